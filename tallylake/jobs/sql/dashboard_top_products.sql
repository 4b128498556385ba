SELECT filter_id, produit, (row_number() OVER ranking)::INT AS place, revenue
FROM dashboard_filters
JOIN gold_stats_by_product ON coalesce(len(products), 0) = 0 OR list_contains(products, produit)
WINDOW ranking AS (PARTITION BY filter_id ORDER BY round(revenue, 2) DESC, produit)
QUALIFY place <= 20
