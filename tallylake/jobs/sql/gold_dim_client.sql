SELECT id_client, nom, email, pays, date_inscription
FROM lake_clients
WHERE id_client IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY seq) = 1
