WITH cells AS (
    SELECT year, month, column_name, text, NULL::BIGINT AS id, NULL::DOUBLE AS price, true AS is_text
    FROM bronze_events
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (event_time, event_type, category_code, brand, user_session))
    UNION ALL
    SELECT year, month, column_name, NULL, id, NULL, false
    FROM bronze_events UNPIVOT INCLUDE NULLS (id FOR column_name IN (product_id, user_id))
    UNION ALL
    SELECT year, month, 'price', NULL, NULL, price, false FROM bronze_events
)
SELECT year, month, column_name, count(*) AS total,
       count(*) - count(text) - count(id) - count(price) AS null_rows,
       count(DISTINCT text) + count(DISTINCT id) + count(DISTINCT price) AS distinct_values,
       if(is_text, count(*) FILTER (regexp_full_match(text, ' *')), NULL) AS blank_rows,
       max(length(text))::INT AS max_length,
       min(price) FILTER (isfinite(price)) AS min_value, max(price) FILTER (isfinite(price)) AS max_value
FROM cells
GROUP BY year, month, column_name, is_text
