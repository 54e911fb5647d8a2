WITH verdicts AS (
    SELECT *, row_no NOT IN (SELECT row_no FROM rule_failures WHERE rule_set = 'standard') AS under_standard,
           row_no NOT IN (SELECT row_no FROM rule_failures WHERE rule_set = 'strict') AS under_strict,
           row_no NOT IN (SELECT row_no FROM rule_failures WHERE rule_set = 'required') AS under_required
    FROM numbered_events
),
adoptions AS (
    SELECT *, 'strict' AS rule_set, under_standard AS was_valid, under_strict AS is_valid FROM verdicts
    UNION ALL
    SELECT *, 'required', under_strict, under_required FROM verdicts
)
SELECT rule_set, year, month, count(*) FILTER (is_valid) AS silver_rows, count(*) FILTER (NOT is_valid) AS quarantine_rows,
       count(*) FILTER (was_valid AND NOT is_valid) AS newly_quarantined,
       count(*) FILTER (is_valid AND NOT was_valid) AS released,
       coalesce(sum(price) FILTER (is_valid AND event_type = 'purchase' AND isfinite(price)), 0) AS revenue
FROM adoptions
GROUP BY rule_set, year, month
