WITH choices AS (
    SELECT panel, $strip(name) AS label, fsum(revenue) AS revenue
    FROM (
        SELECT 'country' AS panel, pays AS name, revenue FROM gold_revenue_by_country
        UNION ALL
        SELECT 'product', produit, revenue FROM gold_stats_by_product
    )
    GROUP BY ALL
)
SELECT 'kpi' AS panel, unnest([1, 2, 3]) AS place,
       unnest(['total_revenue', 'total_transactions', 'avg_order_value']) AS label,
       unnest([total_revenue, total_transactions, coalesce(avg_order_value, 0)]) AS figure
FROM gold_kpis
UNION ALL
SELECT 'daily', row_number() OVER (ORDER BY date)::INT, date::VARCHAR, revenue FROM gold_agg_daily
UNION ALL
SELECT 'monthly', row_number() OVER (ORDER BY year_month)::INT, year_month, revenue
FROM gold_agg_monthly
UNION ALL
SELECT panel,
       row_number() OVER (PARTITION BY panel ORDER BY round(revenue, 2) DESC, label)::INT AS place,
       label, revenue
FROM choices
QUALIFY panel = 'country' OR place <= 20
UNION ALL
SELECT panel || '_option', row_number() OVER (PARTITION BY panel ORDER BY label)::INT AS place,
       label, (place <= 5)::DOUBLE
FROM choices
