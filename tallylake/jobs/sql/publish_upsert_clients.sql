SELECT batch.*, note, TIMESTAMP '2026-01-01 03:00:00' AS _written_at
FROM client_documents batch LEFT JOIN served_clients USING (_id)
UNION ALL
SELECT * FROM served_clients ANTI JOIN client_documents USING (_id)
