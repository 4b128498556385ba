WITH newest AS (
    SELECT doc ->> 'total_revenue' AS r, doc ->> 'total_transactions' AS t,
           doc ->> 'avg_order_value' AS a
    FROM valid_docs
    WHERE collection_name = 'kpis'
    ORDER BY _written_at DESC NULLS LAST, doc_id DESC
    LIMIT 1
), figures AS (
    SELECT [if(isfinite(x), x, 0) FOR x IN [$number(r), $number(t), $number(a)]] AS figure
    FROM newest
)
SELECT figure[1] AS total_revenue, trunc(figure[2])::BIGINT AS total_transactions,
       figure[3] AS avg_order_value, printf('%.2f€', figure[1]) AS revenue_text,
       printf('%.2f€', figure[3]) AS average_text
FROM figures
