SELECT *,
       CASE WHEN id_achat IN (SELECT id_achat FROM lake_achats) THEN 'updated' ELSE 'inserted'
       END AS merge_action
FROM silver_clean_achats
UNION ALL
SELECT id_achat, id_client, date_achat, montant, produit, 'kept'
FROM facts ANTI JOIN silver_clean_achats USING (id_achat)
