-- Without dq_timestamp, which is the time of the run.
SELECT user_session, event_type, price, user_id, failed_text AS dq_failed_rules,
       'bronze/events/year=' || year || '/month=' || month || '/' AS dq_source_path
FROM checked
WHERE NOT is_valid
