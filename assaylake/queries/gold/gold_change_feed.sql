SELECT snapshot_no, event_date, category_code, if(row_number() OVER earlier = 1, 'insert', 'update') AS change_type,
       total_revenue, purchase_count, unique_users, lag(total_revenue) OVER earlier AS old_revenue,
       lag(purchase_count) OVER earlier AS old_purchases, lag(unique_users) OVER earlier AS old_users
FROM loads
WINDOW earlier AS (PARTITION BY event_date, category_code ORDER BY snapshot_no)
