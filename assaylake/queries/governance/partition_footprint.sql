SELECT layer, table_name, year, month, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       max(size_bytes) AS largest_bytes, count(*) FILTER (size_bytes < 1000000) AS small_files,
       sum(size_bytes) <= 10000000 AS within_reporting_cap, sum(size_bytes) <= 5000000000 AS within_development_cap
FROM data_files
GROUP BY ALL
