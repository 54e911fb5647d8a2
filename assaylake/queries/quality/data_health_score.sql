SELECT year, month, count(*) FILTER (is_valid) AS valid_records, count(*) FILTER (NOT is_valid) AS quarantined_records,
       count(*) AS total_records,
       (valid_records::HUGEINT * 200000000 + total_records) // (2 * total_records) / 1e6 AS data_health_score
FROM checked
GROUP BY year, month
HAVING valid_records > 0
