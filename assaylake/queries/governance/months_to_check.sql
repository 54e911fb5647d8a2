WITH files AS (SELECT *, make_timestamp(epoch_us(modified_at)) AS written_at FROM data_files),
landed AS (
    SELECT table_name, year, month, sum(size_bytes)::BIGINT AS bronze_bytes, max(written_at) AS landed_at
    FROM files WHERE layer = 'bronze' GROUP BY ALL
),
outputs AS (SELECT table_name, year, month, max(written_at) AS checked_at FROM files WHERE layer IN ('silver', 'quarantine') GROUP BY ALL),
reports AS (SELECT table_name, year, month, max(written_at) AS reported_at FROM files WHERE layer = 'dq_results' GROUP BY ALL)
SELECT *, CASE WHEN checked_at >= landed_at AND reported_at >= landed_at THEN 'current'
               WHEN checked_at >= landed_at THEN 'unreported'
               WHEN checked_at < landed_at THEN 'stale'
               ELSE 'unchecked' END AS status
FROM landed LEFT JOIN outputs USING (table_name, year, month) LEFT JOIN reports USING (table_name, year, month)
