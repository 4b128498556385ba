SELECT id_achat, id_client, date_achat, montant, produit, pays, _written_at FROM served_facts
UNION ALL
SELECT id_achat, id_client, date_achat, montant, $strip(produit), $strip(pays),
       TIMESTAMP '2026-01-01 03:00:00'
FROM facts
