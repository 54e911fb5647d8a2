SELECT year, month, sum(price) AS monthly_revenue_all_events FROM valid GROUP BY ALL
