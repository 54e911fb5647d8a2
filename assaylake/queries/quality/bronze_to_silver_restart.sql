SELECT year, month, count(*) FILTER (is_valid) AS silver_rows, count(*) FILTER (NOT is_valid) AS quarantine_rows,
       coalesce(sum(price) FILTER (is_valid), 0) AS silver_price_total, 6::BIGINT AS dq_result_rows
FROM checked
GROUP BY year, month
