SELECT endpoint, latest AS latest_written_at,
       epoch(TIMESTAMP '2024-07-01 12:00:00.5' - latest) AS server_lag_s,
       epoch(TIMESTAMP '2024-07-01 12:01:00' - latest) AS client_lag_s,
       coalesce(strftime(latest, '%Y-%m-%d %H:%M:%S'), 'N/A') AS shown
FROM collections
WHERE endpoint NOT IN ('dim_client', 'dim_date')
