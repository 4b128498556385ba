SELECT id_achat, id_client, date_achat, montant, produit, pays, date FROM facts
