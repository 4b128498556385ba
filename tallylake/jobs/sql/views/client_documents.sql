SELECT id_client AS _id, $strip(nom) AS nom, $strip(email) AS email, $strip(pays) AS pays,
       date_inscription
FROM gold_dim_client
