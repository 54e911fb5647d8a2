WITH closes AS (
    SELECT product_id, event_date, price FROM timed
    QUALIFY row_number() OVER (PARTITION BY product_id, event_date ORDER BY instant DESC, price DESC) = 1
),
changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_date) AS changed FROM closes
),
periods AS (
    SELECT product_id, min(event_date) AS valid_from, min(price) AS price, count(*) AS days_seen
    FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY product_id ORDER BY event_date) AS period FROM changes)
    GROUP BY product_id, period
)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, price, days_seen
FROM periods
