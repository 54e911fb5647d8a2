SELECT date_trunc('hour', instant) AS hour_start, count(*) AS total_records, count(*) FILTER (is_valid) AS valid_records,
       count(*) FILTER (user_id IS NULL) AS null_user_id, count(*) FILTER (price < 0) AS negative_price,
       count(*) FILTER (is_valid) * 100 / count(*) AS data_health_score,
       coalesce(sum(price) FILTER (is_valid AND event_type = 'purchase'), 0) AS revenue
FROM checked
WHERE instant IS NOT NULL
GROUP BY ALL
