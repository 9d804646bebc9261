-- hospital_patient_counts: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
idx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.patient_id
                   ORDER BY a.adm_d DESC, a.dis_d DESC NULLS LAST, a.stay_id DESC) AS rn
        FROM adm a
        WHERE a.adm_d IS NOT NULL AND a.patient_id IN (SELECT patient_id FROM patients)
    ) WHERE rn = 1
),
canon(alias_name, canonical) AS (SELECT alias_name, center_name FROM hospital_aliases),
c AS (SELECT coalesce(canon.canonical, i.center) AS center, count(*) AS patients FROM idx i LEFT JOIN canon ON i.center = canon.alias_name GROUP BY 1)
SELECT center, patients::BIGINT AS patients, row_number() OVER (ORDER BY patients DESC, center ASC)::INT AS rank FROM c
