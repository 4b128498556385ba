SELECT id AS id_client, $present(name) AS nom, $present(address) AS email,
       signed_up AS date_inscription,
       CASE country WHEN 'Netherland' THEN 'Netherlands' WHEN 'UK' THEN 'United Kingdom'
           ELSE $present(country) END AS pays
FROM (
    SELECT seq, $id(id_client) AS id, $time(date_inscription) AS signed_up, $strip(nom) AS name,
           $present(email) AS given, lower($strip(given)) AS address, $strip(pays) AS country
    FROM raw_clients
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY signed_up DESC NULLS FIRST, seq DESC) = 1
