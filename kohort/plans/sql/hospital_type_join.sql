-- hospital_type_join: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
canon(alias_name, canonical) AS (SELECT alias_name, center_name FROM hospital_aliases)
SELECT a.stay_id, coalesce(c.canonical, a.center) AS center, h.center_type
FROM adm a LEFT JOIN canon c ON a.center = c.alias_name JOIN hospitals h ON h.center_name = coalesce(c.canonical, a.center)
