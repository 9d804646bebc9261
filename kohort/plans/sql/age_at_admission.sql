-- age_at_admission: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
pat AS (
    SELECT patient_id, sex_code, try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d')::DATE AS birth_d, try_strptime(CAST(death_date AS VARCHAR), '%Y%m%d')::DATE AS death_d
    FROM patients
)
SELECT a.stay_id, (year(a.adm_d) - year(p.birth_d) - CASE WHEN a.adm_d < p.birth_d + to_years(CAST(year(a.adm_d) - year(p.birth_d) AS INTEGER)) THEN 1 ELSE 0 END) AS age FROM adm a JOIN pat p USING (patient_id)
