CASE WHEN $number({column}) IS NOT NULL AND try_cast($strip({column}) AS DECIMAL(38, 18)) % 1 = 0
    THEN try_cast(try_cast($strip({column}) AS DECIMAL(38, 18)) AS BIGINT) END
