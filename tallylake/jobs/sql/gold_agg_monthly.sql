SELECT year_month, $total(montant) AS revenue,
       lag(revenue) OVER (ORDER BY year_month) AS revenue_prev,
       (revenue - revenue_prev) / nullif(revenue_prev, 0) AS pct_change
FROM facts
WHERE year_month IS NOT NULL
GROUP BY year_month
