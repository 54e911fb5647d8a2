SELECT if(snapshot_no = latest, 'retried', 'stopped') AS stage, year, month, count(*) AS gold_rows,
       sum(total_revenue) AS revenue, snapshot_no AS snapshots
FROM gold_states, snapshots
WHERE snapshot_no >= latest - 1
GROUP BY ALL
