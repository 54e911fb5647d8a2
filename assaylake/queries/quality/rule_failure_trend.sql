SELECT year, month, rule_label, count(*) FILTER (list_contains(failed_rules, rule_label)) AS failed_rows,
       failed_rows / count(*) AS failure_rate,
       lag(failure_rate) OVER (PARTITION BY rule_label ORDER BY year, month) AS previous_rate,
       coalesce(failure_rate > previous_rate, false) AS is_worse
FROM redelivered, unnest(
    ['user_id_complete', 'price_non_negative', 'event_time_complete', 'event_type_complete',
     'product_id_complete', 'event_type_allowed']) rules(rule_label)
GROUP BY year, month, rule_label
