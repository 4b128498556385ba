WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM facts
), series AS (
    SELECT date, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN gold_agg_daily USING (date)
)
SELECT date, revenue, avg(revenue) OVER (ORDER BY date ROWS 6 PRECEDING) AS avg_7d,
       sum(revenue) OVER (PARTITION BY year(date) ORDER BY date) AS revenue_ytd,
       lag(revenue, 364) OVER (ORDER BY date) AS revenue_year_ago
FROM series
