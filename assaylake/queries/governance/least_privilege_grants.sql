WITH drafts AS (
    SELECT *,
           if(resource_name LIKE 'table/%', resource_name, regexp_replace(resource_name, '^([^/]*/[^/]*/).*', '\1*', 's'))
               AS folder,
           if(NOT ends_with(folder, '*') OR ends_with(resource_pattern, '*') AND length(resource_pattern) <= length(folder),
              folder, resource_pattern) AS resource,
           if(NOT ends_with(action_name, '*') OR length(action_pattern) <= length(action_name), action_name, action_pattern)
               AS action
    FROM request_matches
    WHERE NOT is_denied
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY length(resource) + if(ends_with(resource, '*'), -1, 1), resource, action) = 1
)
SELECT role_name, action AS action_pattern, resource AS resource_pattern,
       count(*) AS request_count, max(requested_at) AS last_used_at
FROM drafts
GROUP BY ALL
