WITH nodes AS (
    SELECT *, string_split(category_code, '.') AS segments, unnest(range(len(string_split(category_code, '.')) + 1)) AS depth
    FROM purchases
)
SELECT event_month, depth::INT AS tree_depth, coalesce(array_to_string(segments[1:depth], '.'), '') AS category_path,
       sum(price) AS total_revenue, count(*) AS purchase_count, count(DISTINCT user_id) AS unique_users
FROM nodes
GROUP BY ALL
