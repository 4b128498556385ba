WITH loads AS (
    SELECT *, [nom, email, pays, date_inscription::VARCHAR] AS content
    FROM lake_clients
    WHERE id_client IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_client, loaded_at ORDER BY seq DESC) = 1
), changes AS (
    SELECT *
    FROM loads
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id_client ORDER BY loaded_at)
)
SELECT id_client, (row_number() OVER history)::INT AS version_no, nom, email, pays,
       date_inscription, loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY id_client ORDER BY loaded_at)
