WITH viewed AS (
    SELECT *, min(instant) FILTER (event_type = 'view') OVER (PARTITION BY user_session, product_id) AS first_view
    FROM timed WHERE user_session IS NOT NULL
),
carted AS (
    SELECT *, min(instant) FILTER (event_type = 'cart' AND instant >= first_view)
                  OVER (PARTITION BY user_session, product_id) AS first_cart
    FROM viewed WHERE first_view IS NOT NULL
),
trails AS (
    SELECT first_view, first_cart, bool_or(event_type = 'purchase' AND instant >= first_cart) AS bought
    FROM carted GROUP BY user_session, product_id, first_view, first_cart
)
SELECT first_view::DATE AS view_date, count(*) AS viewed, count(first_cart) AS carted, count(*) FILTER (bought) AS purchased,
       count(first_cart) / count(*) AS cart_rate, count(*) FILTER (bought) / nullif(count(first_cart), 0) AS purchase_rate
FROM trails
GROUP BY ALL
