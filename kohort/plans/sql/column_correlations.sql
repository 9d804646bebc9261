-- column_correlations: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
pat AS (
    SELECT patient_id, sex_code, try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d')::DATE AS birth_d, try_strptime(CAST(death_date AS VARCHAR), '%Y%m%d')::DATE AS death_d
    FROM patients
),
frame AS (
    SELECT a.*, p.sex_code, p.birth_d, p.death_d,
           CASE WHEN p.death_d BETWEEN a.adm_d AND a.dis_d + 30 THEN 1 ELSE 0 END AS event,
           CASE WHEN p.death_d BETWEEN a.adm_d AND a.dis_d + 30 THEN p.death_d - a.adm_d
                ELSE a.dis_d - a.adm_d + 30 END AS time,
           (year(a.adm_d) - year(p.birth_d) - CASE WHEN month(a.adm_d) * 100 + day(a.adm_d) < month(p.birth_d) * 100 + day(p.birth_d) THEN 1 ELSE 0 END) AS age
    FROM adm a JOIN pat p USING (patient_id)
    WHERE a.dis_d >= a.adm_d
)
SELECT 'time' AS column_a, 'event' AS column_b, corr(CAST(time AS DOUBLE), CAST(event AS DOUBLE)) AS r FROM frame
UNION ALL
SELECT 'time' AS column_a, 'age' AS column_b, corr(CAST(time AS DOUBLE), CAST(age AS DOUBLE)) AS r FROM frame
UNION ALL
SELECT 'time' AS column_a, 'icu_flag' AS column_b, corr(CAST(time AS DOUBLE), CAST(icu_flag AS DOUBLE)) AS r FROM frame
UNION ALL
SELECT 'time' AS column_a, 'sex_code' AS column_b, corr(CAST(time AS DOUBLE), CAST(sex_code AS DOUBLE)) AS r FROM frame
UNION ALL
SELECT 'event' AS column_a, 'age' AS column_b, corr(CAST(event AS DOUBLE), CAST(age AS DOUBLE)) AS r FROM frame
UNION ALL
SELECT 'event' AS column_a, 'icu_flag' AS column_b, corr(CAST(event AS DOUBLE), CAST(icu_flag AS DOUBLE)) AS r FROM frame
UNION ALL
SELECT 'event' AS column_a, 'sex_code' AS column_b, corr(CAST(event AS DOUBLE), CAST(sex_code AS DOUBLE)) AS r FROM frame
UNION ALL
SELECT 'age' AS column_a, 'icu_flag' AS column_b, corr(CAST(age AS DOUBLE), CAST(icu_flag AS DOUBLE)) AS r FROM frame
UNION ALL
SELECT 'age' AS column_a, 'sex_code' AS column_b, corr(CAST(age AS DOUBLE), CAST(sex_code AS DOUBLE)) AS r FROM frame
UNION ALL
SELECT 'icu_flag' AS column_a, 'sex_code' AS column_b, corr(CAST(icu_flag AS DOUBLE), CAST(sex_code AS DOUBLE)) AS r FROM frame
