WITH cells AS (
    SELECT dense_rank() OVER (ORDER BY year, month) AS folder_no, year, month, column_name, cell
    FROM (SELECT * REPLACE (product_id::VARCHAR AS product_id) FROM bronze_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (event_type, category_code, brand, product_id))
),
shares AS (
    SELECT folder_no, column_name, cell, count(*) / sum(count(*)) OVER (PARTITION BY folder_no, column_name) AS share
    FROM cells GROUP BY folder_no, column_name, cell
),
compared AS (
    SELECT coalesce(n.folder_no, b.folder_no) AS folder_no, coalesce(n.column_name, b.column_name) AS column_name,
           n.share AS now, b.share AS before
    FROM shares n FULL JOIN (SELECT * REPLACE (folder_no + 1 AS folder_no) FROM shares) b
      ON n.folder_no = b.folder_no AND n.column_name = b.column_name AND n.cell IS NOT DISTINCT FROM b.cell
)
SELECT year, month, column_name, sum(abs(coalesce(now, 0) - coalesce(before, 0))) / 2 AS drift,
       count(*) FILTER (before IS NULL) AS new_values, count(*) FILTER (now IS NULL) AS lost_values
FROM compared JOIN (SELECT DISTINCT folder_no, year, month FROM cells WHERE folder_no > 1) USING (folder_no)
GROUP BY ALL
