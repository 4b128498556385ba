SELECT seq,
       CASE WHEN typed.id_achat IS NULL THEN 'id_achat'
            WHEN typed.id_client IS NULL THEN 'id_client'
            WHEN typed.date_achat IS NULL THEN 'date_achat'
            WHEN typed.montant IS NULL THEN 'montant'
            WHEN typed.montant < 0 THEN 'negative'
            WHEN seq NOT IN (SELECT seq FROM plausible_achats) THEN 'outlier'
            ELSE 'superseded' END AS reason,
       raw.id_achat, raw.id_client, raw.date_achat, raw.montant, raw.produit
FROM raw_achats raw JOIN typed_achats typed USING (seq) ANTI JOIN kept_achats USING (seq)
