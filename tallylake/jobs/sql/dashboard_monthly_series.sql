WITH newest AS (
    SELECT doc ->> 'year_month' AS month, doc ->> 'revenue' AS amount
    FROM valid_docs
    WHERE collection_name = 'agg_monthly'
      AND regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])') AND month NOT LIKE '0000%'
    QUALIFY row_number() OVER (
        PARTITION BY month ORDER BY _written_at DESC NULLS LAST, doc_id DESC
    ) = 1
)
SELECT (month || '-01')::DATE AS month_start, row_number() OVER (ORDER BY month)::INT AS place,
       $number(amount) AS revenue
FROM newest
