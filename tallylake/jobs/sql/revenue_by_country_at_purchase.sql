WITH versions AS (
    SELECT *
    FROM lake_clients
    QUALIFY row_number() OVER (PARTITION BY id_client, loaded_at ORDER BY seq DESC) = 1
)
SELECT year_month, versions.pays, count(*) AS purchases, $total(montant) AS revenue
FROM dated_purchases bought
ASOF JOIN versions ON bought.id_client = versions.id_client AND date_achat >= versions.loaded_at
WHERE versions.pays IS NOT NULL
GROUP BY year_month, versions.pays
