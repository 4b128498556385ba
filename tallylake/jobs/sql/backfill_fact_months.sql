WITH stored AS (
    SELECT id_achat, id_client, date_achat, montant, produit,
           coalesce(year_month, 'none') AS month, month IN ('2024-11', '2024-12') AS rebuilt
    FROM facts
)
SELECT month AS year_month, count(*) AS row_count, $total(montant) AS revenue, rebuilt
FROM (SELECT DISTINCT * FROM stored WHERE rebuilt UNION ALL SELECT * FROM stored WHERE NOT rebuilt)
GROUP BY month, rebuilt
