SELECT year, month, count(*) FILTER (is_valid AND erased) AS silver_erased,
       count(*) FILTER (NOT is_valid AND erased) AS quarantine_erased,
       count(*) FILTER (is_valid AND NOT erased) AS silver_rows, count(*) FILTER (NOT is_valid AND NOT erased) AS quarantine_rows,
       coalesce(sum(price) FILTER (is_valid AND NOT erased AND event_type = 'purchase'), 0) AS revenue
FROM (SELECT *, coalesce(user_id IN (SELECT user_id FROM erasure_requests), false) AS erased FROM checked)
GROUP BY ALL
