-- repeat_episodes: reference statement over the raw tables (DuckDB dialect)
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
cnt AS (SELECT patient_id, count(*) AS stay_count FROM admissions GROUP BY patient_id HAVING count(*) >= 2)
SELECT a.stay_id, a.patient_id, c.stay_count::BIGINT AS stay_count, (p.death_d - a.dis_d)::INT AS days_discharge_to_death,
       CASE WHEN c.stay_count > 2 THEN 1 ELSE 0 END AS review
FROM adm a JOIN cnt c USING (patient_id) LEFT JOIN pat p USING (patient_id)
