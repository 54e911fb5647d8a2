SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session, year, month,
       if(is_valid, 'silver', 'quarantine') AS layer, if(is_valid, NULL, failed_text) AS dq_failed_rules
FROM checked
WHERE year = '2024' AND month = '11'
