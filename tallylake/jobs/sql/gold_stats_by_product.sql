SELECT produit, count(id_achat) AS count, $total(montant) AS revenue, avg(montant) AS mean,
       quantile_cont(montant, 0.5) AS median, stddev_samp(montant) AS std
FROM facts
WHERE produit IS NOT NULL
GROUP BY produit
