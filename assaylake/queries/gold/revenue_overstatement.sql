SELECT year, month, sum(price) AS monthly_revenue_all_events, coalesce(taken, 0) AS monthly_revenue,
       sum(price) / nullif(taken, 0) AS overstatement
FROM valid LEFT JOIN (SELECT year, month, sum(total_revenue) AS taken FROM gold GROUP BY ALL) USING (year, month)
GROUP BY year, month, taken
