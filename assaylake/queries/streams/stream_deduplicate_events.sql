SELECT DISTINCT event_time, event_type, product_id, category_code, brand, price, user_id, user_session FROM valid
