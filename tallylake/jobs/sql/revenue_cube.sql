SELECT year_month, pays, produit, count(id_achat) AS transactions, $total(montant) AS revenue,
       count(DISTINCT id_client) AS customers
FROM facts
GROUP BY CUBE (year_month, pays, produit)
HAVING (year_month IS NOT NULL OR grouping(year_month) = 1)
   AND (pays IS NOT NULL OR grouping(pays) = 1)
   AND (produit IS NOT NULL OR grouping(produit) = 1)
