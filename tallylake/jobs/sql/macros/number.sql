CASE WHEN regexp_full_match(
    $strip({column}), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)'
) THEN try_cast($strip({column}) AS DOUBLE) END
