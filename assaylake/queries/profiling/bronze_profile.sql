SELECT year, month, count(*) AS total, count(*) FILTER (user_id IS NULL) AS null_user_id,
       count(*) FILTER (price < 0) AS negative_price
FROM bronze_events
GROUP BY ALL
