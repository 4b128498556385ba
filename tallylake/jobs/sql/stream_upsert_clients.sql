WITH latest AS (
    SELECT id_client AS _id, $strip(nom) AS nom, $strip(email) AS email, $strip(pays) AS pays,
           date_inscription, loaded_at
    FROM lake_clients
    WHERE id_client IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY seq DESC) = 1
)
SELECT latest.* EXCLUDE (loaded_at), note, loaded_at AS _written_at
FROM latest LEFT JOIN served_clients USING (_id)
UNION ALL
SELECT * FROM served_clients ANTI JOIN latest USING (_id)
