SELECT 'kpi' AS panel, unnest([1, 2, 3, 4]) AS place,
       unnest(['total_revenue', 'total_transactions', 'avg_order_value', 'unique_customers'])
           AS label,
       unnest([total_revenue, total_transactions, avg_order_value, customers]) AS figure
FROM (SELECT *, (SELECT count(DISTINCT id_client) FROM facts) AS customers FROM gold_kpis)
UNION ALL
SELECT 'daily', row_number() OVER (ORDER BY date)::INT, date::VARCHAR, revenue FROM gold_agg_daily
UNION ALL
SELECT 'monthly', row_number() OVER (ORDER BY year_month)::INT, year_month, revenue
FROM gold_agg_monthly
UNION ALL
SELECT 'country', row_number() OVER (ORDER BY round(revenue, 2) DESC, pays)::INT, pays, revenue
FROM (SELECT * FROM gold_revenue_by_country ORDER BY pays LIMIT 5)
UNION ALL
SELECT 'product', row_number() OVER (ORDER BY round(revenue, 2) DESC, produit)::INT, produit,
       revenue
FROM (SELECT * FROM gold_stats_by_product ORDER BY produit LIMIT 5)
UNION ALL
SELECT 'recent', place, id_achat::VARCHAR, montant FROM dashboard_recent_transactions
