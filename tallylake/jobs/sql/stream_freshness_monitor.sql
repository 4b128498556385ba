SELECT endpoint, received_at::DATE AS date, count(*) AS responses,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (epoch(api_time - latest_written_at) > 86400) AS stale,
       max(epoch(api_time - latest_written_at)) AS max_lag_s
FROM opened_responses
GROUP BY endpoint, date
