SELECT filter_id, pays, (row_number() OVER ranking)::INT AS place, revenue
FROM dashboard_filters
JOIN gold_revenue_by_country ON coalesce(len(countries), 0) = 0 OR list_contains(countries, pays)
WINDOW ranking AS (PARTITION BY filter_id ORDER BY round(revenue, 2) DESC, pays)
