WITH cohorts AS (SELECT user_id, date_trunc('week', min(event_date))::DATE AS cohort_week FROM purchases GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_no, cohort_size, count(DISTINCT user_id) AS active_buyers,
       count(DISTINCT user_id) / cohort_size AS retention, sum(price) AS revenue
FROM purchases JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
