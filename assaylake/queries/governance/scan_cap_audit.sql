SELECT principal_id, role_name, requested_at::DATE AS read_date, count(*) AS read_count,
       count(*) FILTER (size_bytes IS NULL) AS unlisted_reads, coalesce(sum(size_bytes), 0)::BIGINT AS scanned_bytes,
       scanned_bytes <= 10000000 AS within_reporting_cap, scanned_bytes <= 5000000000 AS within_development_cap
FROM (SELECT DISTINCT * EXCLUDE (action_pattern, resource_pattern) FROM request_matches WHERE NOT is_denied)
LEFT JOIN lake_objects ON object_key = resource_name
WHERE action_name = 'data:get'
GROUP BY principal_id, role_name, read_date
