WITH carts AS (
    SELECT * FROM timed WHERE event_type = 'cart' AND user_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_session, product_id ORDER BY instant DESC, price DESC, user_id) = 1
)
SELECT user_session, product_id, instant AS carted_at, user_id, price,
       EXISTS (SELECT 1 FROM timed p
               WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
                 AND p.instant >= c.instant AND p.user_session IS DISTINCT FROM c.user_session) AS bought_later
FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM timed e
                  WHERE e.event_type IN ('purchase', 'remove_from_cart') AND e.user_session = c.user_session
                    AND e.product_id = c.product_id AND e.instant >= c.instant)
