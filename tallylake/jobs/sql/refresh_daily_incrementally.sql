SELECT date, count(id_achat) AS transactions, $total(montant) AS revenue,
       avg(montant) AS avg_ticket,
       CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'revised' ELSE 'new'
       END AS change_type,
       fsum(coalesce(montant, 0)) FILTER (is_old) AS revenue_before
FROM (SELECT *, loaded_at < '2024-07-01' AS is_old FROM facts WHERE date IS NOT NULL)
GROUP BY date
