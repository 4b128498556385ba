SELECT id_achat, produit, montant, round(q1 - 3 * (q3 - q1), 6) AS lower_fence,
       round(q3 + 3 * (q3 - q1), 6) AS upper_fence
FROM facts
JOIN (
    SELECT produit, quantile_cont(montant, 0.25) AS q1, quantile_cont(montant, 0.75) AS q3
    FROM facts
    WHERE montant >= 0
    GROUP BY produit
) USING (produit)
WHERE montant >= 0 AND montant NOT BETWEEN lower_fence AND upper_fence
