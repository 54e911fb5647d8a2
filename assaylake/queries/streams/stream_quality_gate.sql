SELECT year, month, failed_text AS dq_failed_rules, if(is_valid, 'silver', 'quarantine') AS layer,
       count(*) AS event_count, coalesce(sum(price) FILTER (isfinite(price)), 0) AS price_total
FROM checked
GROUP BY ALL
