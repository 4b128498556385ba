WITH batched AS (
    SELECT *, (delivered_on >= '2025-07-01')::INT + (delivered_on >= '2025-08-01')::INT AS batch
    FROM usable_achats
), quartiles AS (
    SELECT batch, quantile_cont(montant, 0.25) AS q1, quantile_cont(montant, 0.75) AS q3
    FROM batched GROUP BY batch
), delivered AS (
    SELECT id_achat, id_client, date_achat, montant, produit
    FROM batched JOIN quartiles USING (batch)
    WHERE isfinite(montant) AND (
        NOT isfinite(q3)
        OR montant BETWEEN round(q1 - 3 * (q3 - q1), 6) AND round(q3 + 3 * (q3 - q1), 6)
    )
    QUALIFY row_number() OVER (
        PARTITION BY id_achat ORDER BY batch DESC, date_achat DESC, seq DESC
    ) = 1
), countries AS (
    SELECT id AS id_client, pays
    FROM (
        SELECT $id(id_client) AS id, $time(date_inscription) AS signed_up, seq,
               (delivered_on >= '2025-07-01')::INT + (delivered_on >= '2025-08-01')::INT AS batch,
               CASE country WHEN 'Netherland' THEN 'Netherlands' WHEN 'UK' THEN 'United Kingdom'
                   ELSE $present(country) END AS pays
        FROM (SELECT *, $strip(pays) AS country FROM raw_clients)
        UNION ALL
        SELECT id_client, NULL, NULL, -1, pays FROM gold_dim_client
    )
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch DESC, signed_up DESC NULLS FIRST, seq DESC
    ) = 1
), labelled AS (
    SELECT unnest(['agg_daily', 'revenue_by_country', 'stats_by_product']) AS table_name,
           unnest([date_achat::DATE::VARCHAR, pays, produit]) AS label, id_achat, montant
    FROM (
        SELECT id_achat, id_client, date_achat, montant, produit
        FROM facts ANTI JOIN delivered USING (id_achat)
        UNION ALL
        SELECT * FROM delivered
    ) LEFT JOIN countries USING (id_client)
)
SELECT table_name, label, count(id_achat) AS transactions, $total(montant) AS revenue
FROM labelled
WHERE label IS NOT NULL
GROUP BY ALL
