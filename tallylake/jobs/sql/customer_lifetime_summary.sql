WITH favourites AS (
    SELECT id_client, produit AS favourite_product
    FROM facts
    WHERE produit IS NOT NULL
    GROUP BY id_client, produit
    QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY count(*) DESC, produit) = 1
)
SELECT id_client, known.pays, count(loaded_at) AS purchases, $total(montant) AS revenue,
       count(DISTINCT produit) AS products, min(date_achat) AS first_purchase,
       max(date_achat) AS last_purchase, favourite_product
FROM gold_dim_client known LEFT JOIN facts USING (id_client) LEFT JOIN favourites USING (id_client)
GROUP BY id_client, known.pays, favourite_product
