SELECT * REPLACE (coalesce(montant, 0) AS montant)
FROM facts
WHERE id_client IS NOT NULL AND date_achat IS NOT NULL
