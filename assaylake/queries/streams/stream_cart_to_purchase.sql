SELECT c.user_id, c.product_id, c.instant AS carted_at, min(p.instant) AS purchased_at,
       date_diff('second', c.instant, min(p.instant)) AS seconds_to_purchase
FROM (SELECT DISTINCT user_id, product_id, instant FROM timed WHERE event_type = 'cart') c
LEFT JOIN (SELECT DISTINCT user_id, product_id, instant FROM timed WHERE event_type = 'purchase') p
  ON p.user_id = c.user_id AND p.product_id = c.product_id AND p.instant BETWEEN c.instant AND c.instant + INTERVAL 3600 SECONDS
GROUP BY c.user_id, c.product_id, c.instant
