SELECT produit, count(*) AS amounts,
       CASE WHEN min(x) < max(x) THEN regr_slope(montant, x) END AS slope_per_day,
       CASE WHEN min(x) < max(x) THEN regr_intercept(montant, x) END AS intercept
FROM (SELECT *, date - DATE '2024-01-01' AS x FROM facts)
WHERE produit IS NOT NULL AND x IS NOT NULL AND montant >= 0
GROUP BY produit
