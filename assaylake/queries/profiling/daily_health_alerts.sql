WITH days AS (
    SELECT event_date, count(*) AS total_records, count(*) FILTER (is_valid) AS valid_records
    FROM checked WHERE event_date IS NOT NULL GROUP BY ALL
),
weeks AS (
    SELECT *, sum(total_records) OVER week AS week_total, sum(valid_records) OVER week AS week_valid
    FROM days
    WINDOW week AS (ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT event_date, total_records, valid_records, valid_records * 100 / total_records AS data_health_score,
       week_valid * 100 / week_total AS baseline_score,
       coalesce(100 * (week_valid * total_records - valid_records * week_total) > 5 * week_total * total_records, false) AS alert
FROM weeks
