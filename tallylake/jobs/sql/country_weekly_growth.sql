SELECT pays, week_start, isoyear(week_start)::INT AS iso_year, week(week_start)::INT AS iso_week,
       $total(montant) AS revenue,
       lag(revenue) OVER (PARTITION BY pays ORDER BY week_start) AS revenue_prev,
       round(revenue, 2) / nullif(round(revenue_prev, 2), 0) - 1 AS pct_change
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM facts)
WHERE pays IS NOT NULL AND date IS NOT NULL
GROUP BY pays, week_start
