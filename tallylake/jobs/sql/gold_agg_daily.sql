SELECT date, count(id_achat) AS transactions, $total(montant) AS revenue, avg(montant) AS avg_ticket
FROM facts
WHERE date IS NOT NULL
GROUP BY date
