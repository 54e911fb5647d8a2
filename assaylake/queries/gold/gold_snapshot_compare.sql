SELECT month, count(*) FILTER (snapshot_no = 1) AS rows_then,
       round(coalesce(sum(total_revenue) FILTER (snapshot_no = 1), 0), 2) AS revenue_then,
       count(*) FILTER (snapshot_no = latest) AS rows_now,
       round(sum(total_revenue) FILTER (snapshot_no = latest), 2) AS revenue_now
FROM gold_states, snapshots
GROUP BY month
