-- prior_dose_count: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
doses AS (SELECT DISTINCT patient_id, try_strptime(CAST(dose_date AS VARCHAR), '%Y%m%d')::DATE AS dose_d FROM vaccinations),
c AS (SELECT a.stay_id, count(d.dose_d) AS n FROM adm a LEFT JOIN doses d ON d.patient_id = a.patient_id AND d.dose_d + 14 < a.adm_d GROUP BY a.stay_id)
SELECT stay_id, n::BIGINT AS num_shots, CASE WHEN n > 0 THEN 1 ELSE 0 END AS vaccinated FROM c
