-- multimorbidity_patterns: reference statement over the raw tables (DuckDB dialect)
WITH RECURSIVE has AS (
    SELECT DISTINCT p.patient_id, g.group_name, try_strptime(CAST(p.death_date AS VARCHAR), '%Y%m%d') IS NOT NULL AS died
    FROM patients p JOIN chronic_conditions c USING (patient_id) JOIN condition_groups g USING (condition_desc)
),
total AS (SELECT count(*) AS n FROM patients),
single AS (SELECT group_name, count(*) / (SELECT n FROM total) AS share FROM has GROUP BY group_name),
subsets AS (
    SELECT patient_id, died, group_name AS pattern, group_name AS last, 1 AS size, share AS chance FROM has JOIN single USING (group_name)
    UNION ALL
    SELECT s.patient_id, s.died, s.pattern || '+' || h.group_name, h.group_name, s.size + 1, s.chance * g.share
    FROM subsets s JOIN has h ON h.patient_id = s.patient_id AND h.group_name > s.last JOIN single g ON g.group_name = h.group_name
)
SELECT pattern, size, count(*) AS patients, count(*) / (SELECT n FROM total) / min(chance) AS lift, sum(died::INT)::BIGINT AS deaths
FROM subsets WHERE size > 1 GROUP BY pattern, size HAVING 100 * count(*) >= (SELECT n FROM total)
