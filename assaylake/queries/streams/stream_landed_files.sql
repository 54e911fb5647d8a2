WITH judged AS (
    SELECT file_path, malformed,
           coalesce(event_time IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(price)
                    AND price >= 0 AND event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false) AS passes
    FROM landed_events
)
SELECT file_path, count(*) FILTER (malformed) AS malformed_lines, count(*) FILTER (passes) AS valid_rows,
       count(*) FILTER (NOT malformed AND NOT passes) AS quarantined_rows
FROM headers LEFT JOIN judged USING (file_path)
GROUP BY ALL
