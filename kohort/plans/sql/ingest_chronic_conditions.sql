-- ingest_chronic_conditions: reference statement over the raw tables (DuckDB dialect)
SELECT c.patient_id, c.condition_desc, try_strptime(CAST(c.onset_date AS VARCHAR), '%Y%m%d')::DATE AS onset_date, try_strptime(CAST(c.end_date AS VARCHAR), '%Y%m%d')::DATE AS end_date, g.group_name
FROM (SELECT DISTINCT * FROM chronic_conditions) c LEFT JOIN condition_groups g ON c.condition_desc = g.condition_desc
