SELECT id_achat, id_client, date_achat, montant, produit FROM kept_achats
