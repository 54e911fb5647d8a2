-- HMAC-SHA-256 by its definition, with the example secret already combined with the two pads.
WITH pads AS (
    SELECT unhex(rpad('534e575b465a531b455355445342', 128, '36')) AS inner_pad,
           unhex(rpad('39243d312c3039712f393f2e3928', 128, '5c')) AS outer_pad
)
SELECT event_time, event_type, product_id, category_code, brand, price,
       sha256(outer_pad || unhex(sha256(inner_pad || encode('user:' || user_id)))) AS user_token,
       sha256(outer_pad || unhex(sha256(inner_pad || encode('session:' || user_session)))) AS session_token,
       year, month
FROM valid, pads
