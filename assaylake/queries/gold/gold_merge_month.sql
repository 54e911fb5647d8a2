WITH load AS (SELECT * FROM offered WHERE year = '2024' AND month = '10')
SELECT l.* REPLACE (coalesce(e.year, l.year) AS year, coalesce(e.month, l.month) AS month)
FROM load l LEFT JOIN gold_existing e USING (event_date, category_code)
UNION ALL BY NAME
SELECT * FROM gold_existing ANTI JOIN load USING (event_date, category_code)
