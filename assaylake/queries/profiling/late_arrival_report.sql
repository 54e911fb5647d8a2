SELECT year, month, coalesce(strftime(event_date, '%Y-%m'), 'undated') AS event_month,
       date_diff('month', event_date, try_cast(year || '-' || month || '-01' AS DATE))::INT AS months_late,
       count(*) AS event_count, count(DISTINCT event_date) AS event_days,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM valid
GROUP BY ALL
