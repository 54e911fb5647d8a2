WITH stored AS (
    SELECT *, 'strict' AS rule_set FROM numbered_events
    UNION ALL
    (SELECT *, 'required' FROM numbered_deliveries QUALIFY delivery = max(delivery) OVER (PARTITION BY year, month))
),
verdicts AS (
    SELECT stored.*, broken IS NULL AS is_valid
    FROM stored LEFT JOIN (SELECT DISTINCT row_no, rule_set, true AS broken FROM delivery_failures) USING (row_no, rule_set)
)
SELECT rule_set, year, month, count(*) FILTER (is_valid) AS silver_rows, count(*) FILTER (NOT is_valid) AS quarantine_rows,
       coalesce(sum(price) FILTER (is_valid AND event_type = 'purchase' AND isfinite(price)), 0) AS revenue
FROM verdicts
GROUP BY rule_set, year, month
