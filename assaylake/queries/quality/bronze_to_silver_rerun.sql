SELECT year, month, count(*) FILTER (is_valid) AS silver_rows, count(*) FILTER (NOT is_valid) AS quarantine_rows,
       coalesce(sum(price) FILTER (is_valid), 0) AS silver_price_total,
       (SELECT 6 * count(DISTINCT delivery) FROM deliveries d WHERE d.year = r.year AND d.month = r.month) AS dq_result_rows
FROM redelivered r
GROUP BY year, month
