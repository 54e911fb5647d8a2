SELECT year AS run_year, month AS run_month, rule_label,
       if(bool_or(list_contains(failed_rules, rule_label)), 'Failed', 'Passed') AS outcome,
       count(*) FILTER (list_contains(failed_rules, rule_label)) AS failed_rows,
       count(*) AS total_records,
       count(*) FILTER (is_valid) AS valid_records,
       count(*) FILTER (NOT is_valid) AS quarantined_records,
       count(*) FILTER (is_valid) / count(*) * 100 AS data_health_score
FROM checked, unnest(
    ['user_id_complete', 'price_non_negative', 'event_time_complete', 'event_type_complete',
     'product_id_complete', 'event_type_allowed']) rules(rule_label)
GROUP BY year, month, rule_label
