SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session, year, month,
       count(*) FILTER (delivery = 1) AS old_copies, count(*) FILTER (delivery = 2) AS new_copies
FROM deliveries SEMI JOIN bronze_redelivery USING (year, month)
GROUP BY ALL
HAVING old_copies <> new_copies
