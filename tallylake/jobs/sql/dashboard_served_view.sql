WITH choices AS (
    SELECT if(collection_name = 'revenue_by_country', 'country', 'product') AS panel,
           doc ->> if(panel = 'country', 'pays', 'produit') AS label, doc ->> 'revenue' AS amount
    FROM valid_docs
    WHERE collection_name IN ('revenue_by_country', 'stats_by_product') AND label IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY panel, label ORDER BY _written_at DESC NULLS LAST, doc_id DESC
    ) = 1
), rankable AS (
    SELECT panel, label, $number(amount) AS revenue FROM choices
    UNION ALL
    SELECT 'country', pays, $total(montant) FROM current_facts GROUP BY pays
    HAVING 'revenue_by_country' NOT IN (SELECT collection_name FROM served_docs)
    UNION ALL
    SELECT 'product', produit, $total(montant) FROM current_facts GROUP BY produit
    HAVING 'stats_by_product' NOT IN (SELECT collection_name FROM served_docs)
), tiles AS (
    SELECT coalesce(
               (SELECT [total_revenue, total_transactions, avg_order_value]
                FROM serve_kpi_snapshot),
               [$total(montant), count(*), $total(montant) / greatest(count(*), 1)]
           ) || [count(DISTINCT id_client)] AS figures
    FROM current_facts
)
SELECT 'kpi' AS panel, unnest([1, 2, 3, 4]) AS place,
       unnest(['total_revenue', 'total_transactions', 'avg_order_value', 'unique_customers'])
           AS label,
       unnest(figures) AS figure
FROM tiles
UNION ALL
-- This states a store that has monthly documents but no daily ones.
SELECT 'daily', row_number() OVER (ORDER BY day)::INT, day::VARCHAR, $total(montant)
FROM (SELECT date_achat::DATE AS day, montant FROM current_facts WHERE date_achat IS NOT NULL)
GROUP BY day
UNION ALL
SELECT 'monthly', place, strftime(month_start, '%Y-%m'), revenue FROM dashboard_monthly_series
UNION ALL
SELECT panel,
       row_number() OVER (PARTITION BY panel ORDER BY round(revenue, 2) DESC, label)::INT,
       label, revenue
FROM (
    SELECT * FROM rankable WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY panel ORDER BY label) <= 5
)
UNION ALL
SELECT 'recent',
       row_number() OVER (ORDER BY date_achat DESC, id_achat DESC, montant DESC)::INT AS place,
       id_achat::VARCHAR, montant
FROM current_facts
QUALIFY place <= 100
