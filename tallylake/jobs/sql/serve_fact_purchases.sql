SELECT id_achat, id_client, $iso(date_achat) AS date_achat, montant, produit, pays,
       $iso(date) AS date
FROM served_facts
