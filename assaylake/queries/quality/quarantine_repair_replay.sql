WITH sole_users AS (
    SELECT user_session, min(user_id) AS sole_user FROM valid WHERE user_session <> ''
    GROUP BY ALL HAVING count(DISTINCT user_id) = 1
),
repaired AS (
    SELECT event_time,
           translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event_type,
           product_id, category_code, brand, price, coalesce(c.user_id, sole_user) AS user_id, user_session, year, month,
           c.user_id IS NULL AND sole_user IS NOT NULL AS user_repaired
    FROM checked c LEFT JOIN sole_users USING (user_session)
    WHERE NOT is_valid
)
SELECT *, coalesce(event_time IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(price)
                   AND price >= 0 AND event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false) AS released
FROM repaired
