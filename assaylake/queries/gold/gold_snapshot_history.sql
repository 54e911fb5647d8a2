-- Without committed_at, which is the time of the run.
WITH marked AS (SELECT *, snapshot_no = min(snapshot_no) OVER (PARTITION BY event_date, category_code) AS is_new FROM loads)
SELECT snapshot_no, 'overwrite' AS operation, year, month, count(*) FILTER (is_new) AS inserted_rows,
       count(*) FILTER (NOT is_new) AS replaced_rows,
       (SELECT count(*) FROM gold_states s WHERE s.snapshot_no = m.snapshot_no) AS total_rows
FROM marked m
GROUP BY snapshot_no, year, month
