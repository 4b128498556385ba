SELECT id_achat, id_client, date_achat, CASE WHEN isfinite(montant) THEN montant END AS montant,
       produit, pays, date_achat::DATE AS date, strftime(date_achat, '%Y-%m') AS year_month,
       loaded_at
FROM lake_achats LEFT JOIN gold_dim_client USING (id_client)
