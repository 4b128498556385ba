SELECT strftime(date_achat, '%Y-%m') AS year_month, fsum(montant) AS revenue,
       lag(revenue) OVER (ORDER BY year_month) AS revenue_prev,
       (revenue - revenue_prev) / nullif(revenue_prev, 0) AS pct_change
FROM silver_clean_achats
GROUP BY year_month
