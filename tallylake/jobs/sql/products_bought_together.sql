WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY produit) AS baskets
    FROM (SELECT DISTINCT id_client, date, produit FROM dated_purchases WHERE produit IS NOT NULL)
)
SELECT a.produit AS produit_a, b.produit AS produit_b, count(*) AS baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (id_client, date)) FROM items) / (a.baskets * b.baskets)
           AS lift
FROM items a JOIN items b USING (id_client, date)
WHERE a.produit < b.produit
GROUP BY a.produit, b.produit, a.baskets, b.baskets
HAVING count(*) >= 2
