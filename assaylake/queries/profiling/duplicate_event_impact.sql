WITH copies AS (
    SELECT *, row_number() OVER event > 1 AS is_extra, year || month > first(year || month) OVER event AS came_before
    FROM valid
    WINDOW event AS (PARTITION BY event_time, event_type, product_id, category_code, brand, price, user_id, user_session
                     ORDER BY year, month)
)
SELECT year, month, count(*) AS valid_rows, count(*) FILTER (is_extra) AS extra_rows,
       count(*) FILTER (came_before) AS cross_folder_rows,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue,
       coalesce(sum(price) FILTER (event_type = 'purchase' AND is_extra), 0) AS extra_revenue
FROM copies
GROUP BY ALL
