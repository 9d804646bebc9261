-- incremental_lab_staging: reference statement over the raw tables (DuckDB dialect)
SELECT strftime(extracted_at, '%Y-%m') AS month, count(*) AS staged_rows, count(DISTINCT patient_id) AS patients
FROM (SELECT DISTINCT * FROM lab_results) GROUP BY month
