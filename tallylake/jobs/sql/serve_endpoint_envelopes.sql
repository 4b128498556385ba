SELECT endpoint, documents, $iso(latest) AS latest_written_at,
       '2024-07-01T12:00:00.500000' AS api_time
FROM collections
