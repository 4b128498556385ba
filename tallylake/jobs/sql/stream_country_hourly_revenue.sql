SELECT pays, date_trunc('hour', date_achat) AS hour_start, count(*) AS purchases,
       coalesce(fsum(montant) FILTER (isfinite(montant)), 0) AS revenue
FROM (SELECT DISTINCT * FROM lake_achats) JOIN gold_dim_client USING (id_client)
WHERE pays IS NOT NULL AND loaded_at <= date_achat + INTERVAL 24 HOUR
GROUP BY pays, hour_start
