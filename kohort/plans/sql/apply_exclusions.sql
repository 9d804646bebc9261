-- apply_exclusions: reference statement over the raw tables (DuckDB dialect)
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
idx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.patient_id
                   ORDER BY a.adm_d DESC, a.dis_d DESC NULLS LAST, a.stay_id DESC) AS rn
        FROM adm a
        WHERE a.adm_d IS NOT NULL AND a.patient_id IN (SELECT patient_id FROM patients)
    ) WHERE rn = 1
),
idxp AS (
    SELECT i.*, p.sex_code, p.birth_d, p.death_d, (year(i.adm_d) - year(p.birth_d) - CASE WHEN month(i.adm_d) * 100 + day(i.adm_d) < month(p.birth_d) * 100 + day(p.birth_d) THEN 1 ELSE 0 END) AS age
    FROM idx i JOIN pat p USING (patient_id)
),
lab AS (SELECT x.*, (SELECT split_part(w.period_name, ' ', 2) FROM waves w WHERE x.adm_d BETWEEN w.start_date AND w.end_date ORDER BY w.start_date LIMIT 1) AS wave, x.death_d - x.dis_d AS g FROM idxp x)
SELECT patient_id, stay_id, age, wave, CASE WHEN g BETWEEN -365 AND 30 THEN 1 ELSE 0 END AS hospital_outcome
FROM lab
WHERE age >= 18 AND dis_d - adm_d >= 0 AND (g IS NULL OR g >= -365) AND wave IS NOT NULL AND wave NOT IN ('1', '2')
