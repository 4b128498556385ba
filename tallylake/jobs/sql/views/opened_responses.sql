SELECT response_id, endpoint, received_at,
       CASE json_type(body) WHEN 'OBJECT' THEN 'envelope' WHEN 'ARRAY' THEN 'array' ELSE 'failed'
       END AS outcome,
       CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' ELSE body -> '$.data[*]' END AS data,
       $time(written) AS latest_written_at, $time(served) AS api_time
FROM (
    SELECT *,
           if(http_status = 200 AND json_valid(payload), $exact_ids(payload), NULL) AS body,
           body ->> 'latest_written_at' AS written, body ->> 'api_time' AS served
    FROM api_responses
)
