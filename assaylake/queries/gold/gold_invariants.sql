SELECT 'buyers_over_purchases' AS check_name, count(*) AS violations FROM gold_on_existing WHERE unique_users > purchase_count
UNION ALL
SELECT 'missing', count(*) FROM pooled ANTI JOIN gold_on_existing USING (event_date, category_code)
UNION ALL
SELECT 'different', count(*) FROM pooled p JOIN gold_on_existing g USING (event_date, category_code)
WHERE p.purchase_count <> g.purchase_count OR p.unique_users <> g.unique_users OR abs(p.total_revenue - g.total_revenue) > 0.005
UNION ALL
SELECT 'unsupported', count(*)
FROM gold_on_existing ANTI JOIN pooled USING (event_date, category_code) SEMI JOIN bronze_events USING (year, month)
