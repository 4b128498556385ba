SELECT date, count(*) AS purchases, count(*) FILTER (delay > 86400) AS late_purchases,
       coalesce(fsum(montant) FILTER (delay > 86400), 0) AS late_revenue,
       quantile_cont(delay, 0.5) AS median_delay_s, max(delay) AS max_delay_s
FROM (SELECT *, epoch(loaded_at - date_achat) AS delay FROM facts WHERE date IS NOT NULL)
GROUP BY date
