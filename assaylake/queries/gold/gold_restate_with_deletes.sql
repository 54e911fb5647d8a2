WITH restated AS (
    SELECT event_date, coalesce(category_code, 'unknown') AS category_code, sum(price) AS total_revenue,
           count(*) AS purchase_count, count(DISTINCT user_id) AS unique_users
    FROM redelivered WHERE is_valid AND event_type = 'purchase' AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, category_code,
       CASE WHEN o.purchase_count IS NULL THEN 'insert' WHEN n.purchase_count IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       n.total_revenue, n.purchase_count, n.unique_users
FROM pooled o FULL JOIN restated n USING (event_date, category_code)
WHERE o.purchase_count IS DISTINCT FROM n.purchase_count OR o.unique_users <> n.unique_users
   OR abs(o.total_revenue - n.total_revenue) > 0.005
