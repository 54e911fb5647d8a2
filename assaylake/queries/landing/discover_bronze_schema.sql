WITH named AS (SELECT DISTINCT file_path, year, month, unnest(fields) AS column_name FROM headers),
cells AS (
    SELECT n.*, cells[list_position(names, column_name)] AS cell
    FROM named n LEFT JOIN body_lines USING (file_path)
)
SELECT year, month, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL)
                 FILTER (cell IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(DISTINCT file_path) AS files, count(cell) AS filled
FROM cells
GROUP BY year, month, column_name
