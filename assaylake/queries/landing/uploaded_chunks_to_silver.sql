SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session, year, month, layer,
       if(malformed, line_text, NULL) AS raw_line
FROM layered_lines
