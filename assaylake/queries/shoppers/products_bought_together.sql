WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT user_session, product_id FROM valid WHERE event_type = 'purchase' AND user_session IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
       b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT user_session) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
