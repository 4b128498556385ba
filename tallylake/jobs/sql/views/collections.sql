SELECT collection_name, replace(collection_name, 'purchases', 'purchase') AS endpoint,
       count(id) AS documents, max(_written_at) AS latest
FROM unnest([
    'dim_client', 'dim_date', 'fact_purchases', 'agg_daily', 'agg_monthly', 'revenue_by_country',
    'stats_by_product', 'kpis'
]) names(collection_name)
LEFT JOIN (
    SELECT collection_name, doc_id AS id, _written_at FROM served_docs
    UNION ALL SELECT 'dim_client', _id, _written_at FROM served_clients
) USING (collection_name)
GROUP BY collection_name
