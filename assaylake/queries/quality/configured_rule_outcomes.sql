WITH per_rule AS (SELECT rule_id, count(*) AS failed, count(*) FILTER (in_set = 1) AS sole FROM rule_failures GROUP BY ALL),
per_set AS (SELECT rule_set, count(DISTINCT row_no) AS quarantined FROM rule_failures GROUP BY ALL)
SELECT rule_id, rule_set, rule_label,
       CASE WHEN NOT usable THEN 'Skipped' WHEN failed > 0 THEN 'Failed' ELSE 'Passed' END AS outcome,
       if(usable, coalesce(failed, 0), NULL) AS failed_rows, if(usable, coalesce(sole, 0), NULL) AS sole_failures,
       coalesce(quarantined, 0) AS set_quarantined
FROM usable_rules LEFT JOIN per_rule USING (rule_id) LEFT JOIN per_set USING (rule_set)
