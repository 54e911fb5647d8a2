WITH gaps AS (
    SELECT *, epoch(instant) - epoch(lag(instant) OVER (PARTITION BY user_id ORDER BY instant)) > 1800 AS pauses FROM timed
),
numbered AS (SELECT *, count(*) FILTER (pauses) OVER (PARTITION BY user_id ORDER BY instant) AS visit_no FROM gaps)
SELECT user_id, min(instant) AS visit_start, max(instant) AS visit_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM numbered
GROUP BY user_id, visit_no
