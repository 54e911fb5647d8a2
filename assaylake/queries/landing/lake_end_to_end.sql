-- Empty text has become null by the time it is checked.
WITH landed AS (
    SELECT year, month, event_type, event_date, price, is_valid AND event_time <> '' AS passes,
           coalesce(nullif(category_code, ''), 'unknown') AS category
    FROM checked
),
folder_rows AS (
    SELECT year || month AS folder, event_date, category, sum(price) AS revenue, count(*) AS bought
    FROM landed WHERE passes AND event_type = 'purchase' AND event_date IS NOT NULL
    GROUP BY ALL
),
final_rows AS (
    SELECT min(folder) AS folder, arg_max(revenue, folder) AS revenue, arg_max(bought, folder) AS bought
    FROM folder_rows GROUP BY event_date, category
),
counts AS (
    SELECT year, month, count(*) FILTER (passes) AS valid_records, count(*) FILTER (NOT passes) AS quarantined_records
    FROM landed GROUP BY ALL
)
SELECT counts.*, count(folder) AS gold_rows, coalesce(sum(revenue), 0) AS monthly_revenue,
       coalesce(sum(bought), 0)::BIGINT AS total_purchases
FROM counts LEFT JOIN final_rows ON folder = year || month
GROUP BY ALL
