SELECT event_date, product_id, count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count, count(*) FILTER (event_type = 'remove_from_cart') AS removal_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue, count(DISTINCT user_id) AS unique_shoppers,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS unique_buyers
FROM valid
WHERE event_date IS NOT NULL
GROUP BY ALL
