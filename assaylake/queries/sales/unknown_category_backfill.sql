WITH sightings AS (
    SELECT product_id, instant, min(category_code) AS code FROM timed WHERE category_code IS NOT NULL GROUP BY ALL
)
SELECT p.event_time, p.product_id, p.user_id, p.price, coalesce(code, 'unknown') AS filled_category, s.instant AS evidence_time
FROM (SELECT * FROM timed WHERE event_type = 'purchase' AND category_code IS NULL) p
ASOF LEFT JOIN sightings s ON p.product_id = s.product_id AND p.instant >= s.instant
