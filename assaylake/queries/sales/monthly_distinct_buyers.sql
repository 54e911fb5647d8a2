SELECT event_month, count(DISTINCT user_id) AS distinct_buyers,
       count(DISTINCT user_id) FILTER (event_month = first_month) AS new_buyers,
       count(DISTINCT user_id) FILTER (event_month > first_month) AS returning_buyers,
       count(DISTINCT (user_id, event_date, category_code)) AS summed_daily_buyers,
       summed_daily_buyers / distinct_buyers AS overcount
FROM (SELECT *, min(event_month) OVER (PARTITION BY user_id) AS first_month FROM purchases)
GROUP BY event_month
