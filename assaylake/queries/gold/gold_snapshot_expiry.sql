SELECT snapshot_no, year, month, count(*) AS gold_rows, sum(total_revenue) AS revenue
FROM gold_states, snapshots
WHERE snapshot_no > latest - 2
GROUP BY ALL
