SELECT filter_id, $total(montant) AS total_revenue, count(loaded_at) AS total_transactions,
       total_revenue / greatest(total_transactions, 1) AS avg_order_value,
       count(DISTINCT id_client) AS unique_customers
FROM dashboard_filters
LEFT JOIN facts
    ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
    AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, pays))
    AND (coalesce(len(products), 0) = 0 OR list_contains(products, produit))
GROUP BY filter_id
