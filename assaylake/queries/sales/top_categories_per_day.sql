SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY round(total_revenue, 2) DESC, category_code))::INT AS day_rank,
       category_code, total_revenue, purchase_count, unique_users,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY event_date), 0) AS revenue_share
FROM pooled
QUALIFY day_rank <= 3
