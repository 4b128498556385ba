WITH RECURSIVE addresses AS (
    SELECT id_client, lower($strip(email)) AS address FROM lake_clients WHERE email LIKE '%@%'
), reach AS (
    SELECT id_client, id_client AS reached FROM gold_dim_client
    UNION
    SELECT reach.id_client, other.id_client
    FROM reach
    JOIN addresses one ON one.id_client = reached
    JOIN addresses other ON other.address = one.address AND other.id_client IS NOT NULL
)
SELECT id_client, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id_client
