-- cohort_sanity: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
lab AS (SELECT a.*, coalesce((SELECT split_part(w.period_name, ' ', 2) FROM waves w WHERE a.adm_d BETWEEN w.start_date AND w.end_date ORDER BY w.start_date LIMIT 1), 'Unknown') AS wave FROM adm a)
SELECT wave, count(*)::BIGINT AS rows, min(adm_d) AS first_admission, max(adm_d) AS last_admission,
       count(*) FILTER (WHERE adm_d IS NULL)::BIGINT AS missing_admission, count(*) FILTER (WHERE dis_d IS NULL)::BIGINT AS missing_discharge,
       count(DISTINCT center)::BIGINT AS hospitals
FROM lab GROUP BY wave
UNION ALL
SELECT 'All', count(*), min(adm_d), max(adm_d), count(*) FILTER (WHERE adm_d IS NULL), count(*) FILTER (WHERE dis_d IS NULL), count(DISTINCT center)
FROM lab
