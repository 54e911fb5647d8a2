SELECT role_name, action_pattern, resource_pattern, count(request_id) AS request_count,
       count(DISTINCT principal_id) AS principal_count, max(requested_at) AS last_used_at, count(request_id) = 0 AS unused
FROM (SELECT * FROM grants WHERE effect = 'Allow')
LEFT JOIN (SELECT * FROM request_matches WHERE NOT is_denied) USING (role_name, action_pattern, resource_pattern)
GROUP BY role_name, action_pattern, resource_pattern
