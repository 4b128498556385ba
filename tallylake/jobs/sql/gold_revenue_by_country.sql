SELECT pays, $total(montant) AS revenue, count(id_achat) AS transactions
FROM facts
WHERE pays IS NOT NULL
GROUP BY pays
