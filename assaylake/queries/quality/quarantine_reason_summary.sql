SELECT year, month, failed_text AS dq_failed_rules, count(*) AS quarantined_rows,
       count(*) FILTER (event_type = 'purchase') AS purchase_rows,
       coalesce(sum(price) FILTER (event_type = 'purchase' AND isfinite(price) AND price > 0), 0) AS revenue_held,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS folder_share
FROM checked
WHERE NOT is_valid
GROUP BY year, month, failed_text
