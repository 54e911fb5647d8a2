-- Each row with the run before which it lands. Empty text has become null by the time it is checked.
WITH landed AS (
    SELECT year, month, event_type, event_date, price, is_valid AND event_time <> '' AS passes,
           coalesce(nullif(category_code, ''), 'unknown') AS category,
           CASE WHEN delivery = 2 THEN 3
                WHEN dense_rank() OVER (PARTITION BY delivery ORDER BY year, month) <= 2 THEN 1
                ELSE 2 END AS arrival
    FROM checked_deliveries
),
runs AS (SELECT range AS run_no FROM range(1, 5)),
arrivals AS (
    SELECT arrival, year, month, count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed
    FROM landed GROUP BY ALL
),
folders AS (
    SELECT run_no, year, month, max(arrival) = run_no AS processed,
           arg_max(passed, arrival) AS silver_rows, arg_max(failed, arrival) AS quarantine_rows
    FROM runs JOIN arrivals ON arrival <= run_no
    GROUP BY run_no, year, month
),
load_rows AS (
    SELECT arrival, year || month AS folder, event_date, category, sum(price) AS revenue
    FROM landed WHERE passes AND event_type = 'purchase' AND event_date IS NOT NULL
    GROUP BY ALL
),
gold_rows AS (
    SELECT run_no AS after_run, arg_min(folder, arrival || folder) AS home, arg_max(revenue, arrival || folder) AS revenue
    FROM runs JOIN load_rows ON arrival <= run_no
    GROUP BY run_no, event_date, category
)
SELECT folders.*, coalesce(sum(revenue), 0) AS monthly_revenue
FROM folders LEFT JOIN gold_rows ON after_run = run_no AND home = year || month
GROUP BY ALL
