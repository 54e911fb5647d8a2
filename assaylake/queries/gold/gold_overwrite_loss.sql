-- A purchase is lost if a later folder has one of the same day and category.
SELECT event_month, sum(price) AS true_revenue,
       count(DISTINCT (event_date, category_code)) FILTER (is_lost) AS overwritten_rows,
       count(*) FILTER (is_lost) AS lost_purchases, coalesce(sum(price) FILTER (is_lost), 0) AS lost_revenue,
       lost_revenue / nullif(true_revenue, 0) AS lost_share
FROM (SELECT *, year || month < max(year || month) OVER (PARTITION BY event_date, category_code) AS is_lost FROM purchases)
GROUP BY event_month
