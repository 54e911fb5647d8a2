WITH standing AS (SELECT * EXCLUDE (delivery) FROM redelivered),
stored AS (SELECT * EXCLUDE (delivery) FROM checked),
counted AS (
    SELECT year, month, 'bronze' AS kind FROM standing
    UNION ALL SELECT year, month, 'stored' FROM stored
    UNION ALL SELECT year, month, 'missing' FROM (FROM standing EXCEPT ALL FROM stored)
    UNION ALL SELECT year, month, 'surplus' FROM (FROM stored EXCEPT ALL FROM standing)
)
SELECT year, month, count(*) FILTER (kind = 'bronze') AS bronze_rows, count(*) FILTER (kind = 'stored') AS stored_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows, count(*) FILTER (kind = 'surplus') AS surplus_rows
FROM counted
GROUP BY ALL
