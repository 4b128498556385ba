SELECT _id AS id_client,
       CASE WHEN served._id IS NULL THEN 'new' WHEN batch._id IS NULL THEN 'absent' ELSE 'changed'
       END AS change_type,
       list_filter([
           CASE WHEN batch.nom IS DISTINCT FROM served.nom THEN 'nom' END,
           CASE WHEN batch.email IS DISTINCT FROM served.email THEN 'email' END,
           CASE WHEN batch.pays IS DISTINCT FROM served.pays THEN 'pays' END,
           CASE WHEN batch.date_inscription IS DISTINCT FROM served.date_inscription
               THEN 'date_inscription' END
       ], lambda name: name IS NOT NULL AND batch._id = served._id) AS changed_columns
FROM client_documents batch FULL JOIN served_clients served USING (_id)
WHERE change_type <> 'changed' OR len(changed_columns) > 0
