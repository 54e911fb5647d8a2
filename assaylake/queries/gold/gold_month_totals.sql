SELECT month, count(*) AS gold_rows, round(sum(total_revenue), 2) AS revenue
FROM gold_on_existing
GROUP BY month
ORDER BY month
