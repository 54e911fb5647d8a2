WITH prices AS (SELECT product_id, list(price ORDER BY price) AS sorted FROM valid WHERE price > 0 GROUP BY ALL),
medians AS (SELECT product_id, (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) / 2 AS median_price FROM prices)
SELECT event_time, event_type, product_id, price, year, month, median_price,
       if(price > 10 * median_price, 'high', 'low') AS direction
FROM valid JOIN medians USING (product_id)
WHERE price > 10 * median_price OR price * 10 < median_price
