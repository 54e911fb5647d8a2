WITH judged AS (
    SELECT role_name, object_key, bool_or(effect = 'Deny') AS is_denied
    FROM grants, lake_objects
    WHERE if(ends_with(action_pattern, '*'), starts_with('data:get', action_pattern[:-2]), action_pattern = 'data:get')
      AND if(ends_with(resource_pattern, '*'), starts_with(object_key, resource_pattern[:-2]), object_key = resource_pattern)
    GROUP BY ALL
)
SELECT role_name, split_part(object_key, '/', 1) AS layer, count(*) AS object_count,
       count(*) FILTER (NOT is_denied) AS readable_objects, count(*) FILTER (is_denied) AS denied_objects,
       coalesce(sum(size_bytes) FILTER (NOT is_denied), 0)::BIGINT AS readable_bytes
FROM (SELECT * FROM (SELECT DISTINCT role_name FROM access_policies WHERE role_name IS NOT NULL), lake_objects)
LEFT JOIN judged USING (role_name, object_key)
GROUP BY ALL
