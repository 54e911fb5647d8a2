SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session, year, month,
       list_filter(['user_id_complete', 'price_non_negative', 'event_time_complete', 'event_type_complete',
                    'product_id_complete', 'event_type_allowed'],
                   lambda label: NOT list_contains(failed_rules, label)) AS dq_rules_passed,
       failed_rules AS dq_rules_failed, []::VARCHAR[] AS dq_rules_skipped, if(is_valid, 'Passed', 'Failed') AS dq_result
FROM checked
