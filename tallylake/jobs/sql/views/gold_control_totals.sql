SELECT 'dim_client' AS table_name, count(*) AS row_count, NULL::DOUBLE AS revenue
FROM gold_dim_client
UNION ALL SELECT 'dim_date', count(*), NULL FROM gold_dim_date
UNION ALL SELECT 'fact_purchases', count(*), $total(montant) FROM gold_fact_purchases
UNION ALL SELECT 'agg_daily', count(*), $total(revenue) FROM gold_agg_daily
UNION ALL SELECT 'agg_monthly', count(*), $total(revenue) FROM gold_agg_monthly
UNION ALL SELECT 'revenue_by_country', count(*), $total(revenue) FROM gold_revenue_by_country
UNION ALL SELECT 'stats_by_product', count(*), $total(revenue) FROM gold_stats_by_product
UNION ALL SELECT 'kpis', count(*), $total(total_revenue) FROM gold_kpis
