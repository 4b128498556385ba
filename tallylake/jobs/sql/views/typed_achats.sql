SELECT seq, delivered_on, $id(id_achat) AS id_achat, $id(id_client) AS id_client,
       $time(date_achat) AS date_achat, $number(montant) AS montant, $present(produit) AS produit
FROM raw_achats
