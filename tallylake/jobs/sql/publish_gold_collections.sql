SELECT collection_name,
       CASE collection_name WHEN 'dim_client' THEN 'upsert' ELSE 'append' END AS publish_mode,
       documents AS docs_before, row_count AS docs_published,
       CASE publish_mode WHEN 'upsert' THEN (SELECT count(*) FROM publish_upsert_clients)
           ELSE documents + row_count END AS docs_after,
       CASE publish_mode WHEN 'upsert' THEN (SELECT max(_written_at) FROM publish_upsert_clients)
           ELSE greatest(latest, CASE WHEN row_count > 0 THEN TIMESTAMP '2026-01-01 03:00:00' END)
       END AS latest_written_at
FROM collections JOIN gold_control_totals ON table_name = collection_name
