WITH members AS (
    SELECT id_client, date_inscription, strftime(date_inscription, '%Y-%m') AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM gold_dim_client
)
SELECT cohort, date_diff('month', date_inscription, date_achat)::INT AS month_offset, cohort_size,
       count(DISTINCT id_client) AS active_customers, active_customers / cohort_size AS retention,
       fsum(montant) AS revenue
FROM dated_purchases JOIN members USING (id_client)
WHERE month_offset >= 0
GROUP BY cohort, month_offset, cohort_size
