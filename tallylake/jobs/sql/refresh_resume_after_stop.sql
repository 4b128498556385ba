SELECT id_achat, id_client, date_achat, montant, $strip(produit) AS produit, pays,
       date_achat::DATE AS date
FROM silver_clean_achats LEFT JOIN silver_clean_clients USING (id_client)
