-- null_profile: reference statement over the raw tables (DuckDB dialect)
WITH t AS (SELECT * FROM admissions)
SELECT 'stay_id' AS column_name, count(*) FILTER (WHERE stay_id IS NULL)::BIGINT AS nulls, count(*)::BIGINT AS rows, CASE WHEN count(*) FILTER (WHERE stay_id IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END AS over_half FROM t
UNION ALL
SELECT 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS nulls, count(*)::BIGINT AS rows, CASE WHEN count(*) FILTER (WHERE patient_id IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END AS over_half FROM t
UNION ALL
SELECT 'center_code' AS column_name, count(*) FILTER (WHERE center_code IS NULL)::BIGINT AS nulls, count(*)::BIGINT AS rows, CASE WHEN count(*) FILTER (WHERE center_code IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END AS over_half FROM t
UNION ALL
SELECT 'center_name' AS column_name, count(*) FILTER (WHERE center_name IS NULL)::BIGINT AS nulls, count(*)::BIGINT AS rows, CASE WHEN count(*) FILTER (WHERE center_name IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END AS over_half FROM t
UNION ALL
SELECT 'admission_date' AS column_name, count(*) FILTER (WHERE admission_date IS NULL OR admission_date = -1)::BIGINT AS nulls, count(*)::BIGINT AS rows, CASE WHEN count(*) FILTER (WHERE admission_date IS NULL OR admission_date = -1) > 0.5 * count(*) THEN 1 ELSE 0 END AS over_half FROM t
UNION ALL
SELECT 'discharge_date' AS column_name, count(*) FILTER (WHERE discharge_date IS NULL OR discharge_date = -1)::BIGINT AS nulls, count(*)::BIGINT AS rows, CASE WHEN count(*) FILTER (WHERE discharge_date IS NULL OR discharge_date = -1) > 0.5 * count(*) THEN 1 ELSE 0 END AS over_half FROM t
UNION ALL
SELECT 'icu_flag' AS column_name, count(*) FILTER (WHERE icu_flag IS NULL)::BIGINT AS nulls, count(*)::BIGINT AS rows, CASE WHEN count(*) FILTER (WHERE icu_flag IS NULL) > 0.5 * count(*) THEN 1 ELSE 0 END AS over_half FROM t
UNION ALL
SELECT 'icu_days' AS column_name, count(*) FILTER (WHERE icu_days IS NULL OR isnan(icu_days))::BIGINT AS nulls, count(*)::BIGINT AS rows, CASE WHEN count(*) FILTER (WHERE icu_days IS NULL OR isnan(icu_days)) > 0.5 * count(*) THEN 1 ELSE 0 END AS over_half FROM t
