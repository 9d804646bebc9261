-- duplicate_row_report: reference statement over the raw tables (DuckDB dialect)
SELECT 'patients' AS table_name, (SELECT count(*) FROM patients)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM patients))::BIGINT AS distinct_rows, ((SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)))::BIGINT AS repeated
UNION ALL
SELECT 'admissions' AS table_name, (SELECT count(*) FROM admissions)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions))::BIGINT AS distinct_rows, ((SELECT count(*) FROM admissions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)))::BIGINT AS repeated
UNION ALL
SELECT 'chronic_conditions' AS table_name, (SELECT count(*) FROM chronic_conditions)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM chronic_conditions))::BIGINT AS distinct_rows, ((SELECT count(*) FROM chronic_conditions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chronic_conditions)))::BIGINT AS repeated
UNION ALL
SELECT 'lab_results' AS table_name, (SELECT count(*) FROM lab_results)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results))::BIGINT AS distinct_rows, ((SELECT count(*) FROM lab_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results)))::BIGINT AS repeated
UNION ALL
SELECT 'vaccinations' AS table_name, (SELECT count(*) FROM vaccinations)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM vaccinations))::BIGINT AS distinct_rows, ((SELECT count(*) FROM vaccinations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vaccinations)))::BIGINT AS repeated
