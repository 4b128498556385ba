SELECT id_client, nullif(nom, '') AS nom, nullif(email, '') AS email, nullif(pays, '') AS pays,
       date_inscription
FROM gold_dim_client
