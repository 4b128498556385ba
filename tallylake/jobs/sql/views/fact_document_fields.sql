SELECT id_achat, id_client, $iso(date_achat) AS date_achat, montant, $strip(produit) AS produit,
       $strip(pays) AS pays, $iso(date) AS date
FROM facts
