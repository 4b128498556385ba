SELECT response_id, endpoint, outcome, coalesce(len(data), 0) AS documents, latest_written_at,
       epoch(api_time - latest_written_at) AS server_lag_s,
       epoch(received_at - latest_written_at) AS client_lag_s
FROM opened_responses
