SELECT id_achat, id_client, date_achat, montant, produit
FROM usable_achats
WHERE isfinite(montant)
QUALIFY row_number() OVER (PARTITION BY id_achat ORDER BY date_achat DESC, seq DESC) = 1
