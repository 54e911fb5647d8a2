WITH wanted AS (
    SELECT * FROM (SELECT DISTINCT year, month FROM headers), (SELECT DISTINCT unnest(fields) AS column_name FROM headers)
    WHERE column_name <> ''
),
filled AS (
    SELECT year, month, column_name, layer,
           CASE column_name WHEN 'price' THEN price::TEXT WHEN 'user_id' THEN user_id::TEXT
                            WHEN 'product_id' THEN product_id::TEXT
                            ELSE cells[list_position(names, column_name)] END AS cell
    FROM wanted LEFT JOIN layered_lines USING (year, month)
)
SELECT year, month, column_name, count(cell) FILTER (layer = 'silver') AS silver_values,
       count(cell) FILTER (layer = 'quarantine') AS quarantine_values
FROM filled
GROUP BY year, month, column_name
