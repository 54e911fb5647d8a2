-- Named subqueries for the statements beside the queries, in DuckDB SQL over the input tables.
WITH RECURSIVE
deliveries AS (
    SELECT *, 1 AS delivery FROM bronze_events
    UNION ALL
    SELECT *, 2 AS delivery FROM bronze_redelivery
),
-- Every row of both deliveries with the rules that it breaks, and its date and instant where readable.
checked_deliveries AS (
    SELECT *,
           list_filter([
               CASE WHEN user_id IS NULL THEN 'user_id_complete' END,
               CASE WHEN NOT coalesce(isfinite(price) AND price >= 0, false) THEN 'price_non_negative' END,
               CASE WHEN event_time IS NULL THEN 'event_time_complete' END,
               CASE WHEN event_type IS NULL THEN 'event_type_complete' END,
               CASE WHEN product_id IS NULL THEN 'product_id_complete' END,
               CASE WHEN NOT coalesce(event_type IN ('view', 'cart', 'purchase', 'remove_from_cart'), false)
                    THEN 'event_type_allowed' END
           ], lambda label: label IS NOT NULL) AS failed_rules,
           len(failed_rules) = 0 AS is_valid,
           '[' || coalesce(array_to_string(failed_rules, ', '), '') || ']' AS failed_text,
           CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') AND event_time NOT LIKE '0000%'
                THEN try_cast(left(event_time, 10) AS DATE) END AS event_date,
           CASE WHEN event_date IS NOT NULL AND regexp_full_match(event_time, '.{10} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC')
                THEN try_cast(left(event_time, 19) AS TIMESTAMP) END AS instant
    FROM deliveries
),
checked AS (SELECT * FROM checked_deliveries WHERE delivery = 1),
-- The rows that stand after each redelivered folder has replaced the first delivery.
redelivered AS (
    SELECT * FROM checked_deliveries QUALIFY delivery = max(delivery) OVER (PARTITION BY year, month)
),
valid AS (SELECT * FROM checked WHERE is_valid),
timed AS (SELECT * FROM valid WHERE instant IS NOT NULL),
purchases AS (
    SELECT * REPLACE (coalesce(category_code, 'unknown') AS category_code), strftime(event_date, '%Y-%m') AS event_month
    FROM valid
    WHERE event_type = 'purchase' AND event_date IS NOT NULL
),
-- What each folder offers to Gold, and the snapshot that loads it.
offered AS (
    SELECT event_date, category_code, sum(price) AS total_revenue, count(*) AS purchase_count,
           count(DISTINCT user_id) AS unique_users, year, month
    FROM purchases
    GROUP BY ALL
),
loads AS (SELECT *, dense_rank() OVER (ORDER BY year, month) AS snapshot_no FROM offered),
-- Gold at every snapshot: a key has its latest measures and its earliest folder.
gold_states AS (
    SELECT s.snapshot_no, event_date, category_code,
           arg_max(total_revenue, l.snapshot_no) AS total_revenue,
           arg_max(purchase_count, l.snapshot_no) AS purchase_count,
           arg_max(unique_users, l.snapshot_no) AS unique_users,
           arg_min(year, l.snapshot_no) AS year,
           arg_min(month, l.snapshot_no) AS month
    FROM (SELECT DISTINCT snapshot_no FROM loads) s JOIN loads l ON l.snapshot_no <= s.snapshot_no
    GROUP BY ALL
),
snapshots AS (SELECT coalesce(max(snapshot_no), 0) AS latest FROM loads),
gold AS (SELECT * EXCLUDE (snapshot_no) FROM gold_states WHERE snapshot_no = (SELECT latest FROM snapshots)),
-- The same loads on top of the existing table.
gold_on_existing AS (
    SELECT g.* REPLACE (coalesce(e.year, g.year) AS year, coalesce(e.month, g.month) AS month)
    FROM gold g LEFT JOIN gold_existing e USING (event_date, category_code)
    UNION ALL BY NAME
    SELECT * FROM gold_existing ANTI JOIN gold USING (event_date, category_code)
),
-- Daily revenue over all folders together, filed under its own date.
pooled AS (
    SELECT event_date, category_code, sum(price) AS total_revenue, count(*) AS purchase_count,
           count(DISTINCT user_id) AS unique_users,
           strftime(event_date, '%Y') AS year, strftime(event_date, '%m') AS month
    FROM purchases
    GROUP BY event_date, category_code
),
-- The rules in the rule table, and which of them each numbered event fails.
numbered_deliveries AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM deliveries),
numbered_events AS (SELECT * FROM numbered_deliveries WHERE delivery = 1),
usable_rules AS (
    SELECT *, column_name IN ('price', 'product_id', 'user_id') AS is_number,
           column_name IN ('event_time', 'event_type', 'category_code', 'brand', 'user_session', 'year', 'month') AS is_text,
           CASE rule_kind WHEN 'complete' THEN is_number OR is_text
                          WHEN 'at_least' THEN is_number AND coalesce(NOT isnan(min_value), false)
                          WHEN 'in_set' THEN is_text AND allowed_values IS NOT NULL
                          ELSE false END AS usable
    FROM quality_rules
),
rule_tests AS (
    SELECT delivery, row_no, rule_id, rule_set, rule_kind, min_value, allowed_values,
           CASE column_name WHEN 'price' THEN price WHEN 'product_id' THEN product_id WHEN 'user_id' THEN user_id END AS number,
           CASE column_name WHEN 'event_time' THEN event_time WHEN 'event_type' THEN event_type
                            WHEN 'category_code' THEN category_code WHEN 'brand' THEN brand
                            WHEN 'user_session' THEN user_session WHEN 'year' THEN year WHEN 'month' THEN month END AS text
    FROM numbered_deliveries, usable_rules
    WHERE usable
),
delivery_failures AS MATERIALIZED (
    SELECT delivery, row_no, rule_id, rule_set, count(*) OVER (PARTITION BY row_no, rule_set) AS in_set
    FROM rule_tests
    WHERE NOT coalesce(CASE rule_kind WHEN 'complete' THEN number IS NOT NULL OR text IS NOT NULL
                                      WHEN 'at_least' THEN isfinite(number) AND number >= min_value
                                      ELSE list_contains(allowed_values, text) END, false)
),
rule_failures AS (SELECT * FROM delivery_failures WHERE delivery = 1),
statements AS (
    SELECT policy_id, role_name, unnest(json_extract(document, '$.Statement[*]')) AS statement
    FROM (SELECT *, CASE WHEN json_valid(policy_json) THEN policy_json::JSON END AS document FROM access_policies)
    WHERE role_name IS NOT NULL
),
patterns AS (
    SELECT policy_id, role_name, statement ->> 'Effect' AS effect,
           list_prepend(statement -> 'Action', json_extract(statement, '$.Action[*]')) AS actions,
           list_prepend(statement -> 'Resource', json_extract(statement, '$.Resource[*]')) AS resources
    FROM statements
),
grants AS (
    SELECT role_name, effect, action ->> '$' AS action_pattern, resource ->> '$' AS resource_pattern,
           count(DISTINCT policy_id) AS policy_count
    FROM patterns, unnest(actions) a(action), unnest(resources) r(resource)
    WHERE effect IN ('Allow', 'Deny') AND json_type(action) = 'VARCHAR' AND json_type(resource) = 'VARCHAR'
    GROUP BY ALL
),
requests AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at) FROM access_requests
),
request_matches AS (
    SELECT r.*, effect, action_pattern, resource_pattern,
           bool_or(effect = 'Deny') OVER (PARTITION BY request_id) AS is_denied
    FROM requests r JOIN grants USING (role_name)
    WHERE if(ends_with(action_pattern, '*'), starts_with(action_name, action_pattern[:-2]), action_name = action_pattern)
      AND if(ends_with(resource_pattern, '*'), starts_with(resource_name, resource_pattern[:-2]),
             resource_name = resource_pattern)
),
data_files AS (
    SELECT *, split_part(object_key, '/', 1) AS layer, split_part(object_key, '/', 2) AS table_name,
           split_part(object_key, '/', 3)[6:] AS year, split_part(object_key, '/', 4)[7:] AS month
    FROM lake_objects
    WHERE regexp_full_match(object_key, '[^/]+/[^/]+/year=\d{4}/month=(0[1-9]|1[0-2])/[^/_.][^/]*')
),
split_lines AS (
    SELECT *, regexp_extract(file_path, 'year=(\d+)/', 1) AS year, regexp_extract(file_path, 'month=(\d+)/', 1) AS month,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),'),
               lambda field: if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])) END AS fields
    FROM landing_lines
),
headers AS (SELECT * FROM split_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_path)),
body_lines AS (
    SELECT l.file_path, l.line_no, l.line_text, l.year, l.month, h.fields AS names,
           NOT coalesce(l.line_text <> h.line_text AND len(l.fields) = len(h.fields), false) AS malformed,
           CASE WHEN NOT malformed THEN list_transform(l.fields, lambda field: nullif(field, '')) END AS cells
    FROM split_lines l JOIN headers h ON l.file_path = h.file_path AND l.line_no > h.line_no
),
landed_events AS (
    SELECT file_path, line_no, malformed,
           cells[list_position(names, 'event_time')] AS event_time,
           cells[list_position(names, 'event_type')] AS event_type,
           try_cast(regexp_extract(cells[list_position(names, 'product_id')], '^-?\d+$') AS BIGINT) AS product_id,
           cells[list_position(names, 'category_code')] AS category_code,
           cells[list_position(names, 'brand')] AS brand,
           try_cast(regexp_extract(cells[list_position(names, 'price')], '^-?\d+(\.\d+)?$') AS DOUBLE) AS price,
           try_cast(regexp_extract(cells[list_position(names, 'user_id')], '^-?\d+$') AS BIGINT) AS user_id,
           cells[list_position(names, 'user_session')] AS user_session,
           year, month,
           coalesce([names[i] || '=' || cells[i] FOR i IN range(1, len(cells) + 1)
                     IF cells[i] IS NOT NULL AND names[i] NOT IN ('event_time', 'event_type', 'product_id',
                         'category_code', 'brand', 'price', 'user_id', 'user_session')], []) AS extras
    FROM body_lines
),
layered_lines AS (
    SELECT e.*, names, cells, line_text,
           CASE WHEN e.malformed THEN 'malformed'
                WHEN event_time IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(price)
                     AND price >= 0 AND event_type IN ('view', 'cart', 'purchase', 'remove_from_cart') THEN 'silver'
                ELSE 'quarantine' END AS layer
    FROM landed_events e JOIN body_lines USING (file_path, line_no)
)
