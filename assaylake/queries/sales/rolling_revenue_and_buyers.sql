SELECT d.event_date, d.category_code, d.total_revenue AS day_revenue, sum(price) AS week_revenue,
       count(*) AS week_purchases, count(DISTINCT user_id) AS week_buyers
FROM pooled d JOIN purchases p ON p.category_code = d.category_code AND p.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL
