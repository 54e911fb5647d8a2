SELECT layer, table_name,
       CASE WHEN bool_and(ends_with(object_key, '.parquet')) THEN 'parquet'
            WHEN bool_and(ends_with(object_key, '.csv') OR ends_with(object_key, '.csv.gz')) THEN 'csv'
            ELSE 'mixed' END AS file_format,
       count(*) AS data_files, count(DISTINCT (year, month)) AS partition_count,
       min(year || '-' || month) AS first_partition, max(year || '-' || month) AS last_partition,
       max(year::INT * 12 + month::INT) - min(year::INT * 12 + month::INT) + 1 - count(DISTINCT (year, month)) AS missing_months,
       (SELECT count(*) FROM lake_objects o WHERE starts_with(o.object_key, f.layer || '/' || f.table_name || '/'))
           - count(*) AS stray_objects
FROM data_files f
GROUP BY layer, table_name
