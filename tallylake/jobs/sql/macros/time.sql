CASE WHEN $strip({column}) NOT LIKE '0000%' AND regexp_full_match(
    $strip({column}), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?'
) THEN try_cast($strip({column}) AS TIMESTAMP) END
