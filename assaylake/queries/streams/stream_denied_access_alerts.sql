SELECT principal_id, date_trunc('hour', requested_at) AS hour_start, count(DISTINCT request_id) AS denied_requests,
       count(DISTINCT resource_name) AS resource_count, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM request_matches
WHERE is_denied AND principal_id IS NOT NULL
GROUP BY ALL
HAVING denied_requests >= 3
