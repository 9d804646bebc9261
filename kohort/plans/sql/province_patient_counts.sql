-- province_patient_counts: reference statement over the raw tables (DuckDB dialect)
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
j AS (
    SELECT h.province, h.center_type FROM idx i LEFT JOIN canon c ON i.center = c.alias_name
    LEFT JOIN hospitals h ON h.center_name = coalesce(c.canonical, i.center)
),
lv AS (SELECT 'province' AS level, province AS value, count(*) AS patients FROM j GROUP BY province
    UNION ALL SELECT 'center_type', center_type, count(*) FROM j GROUP BY center_type)
SELECT level, value, patients::BIGINT AS patients, row_number() OVER (PARTITION BY level ORDER BY patients DESC, value ASC NULLS LAST)::INT AS rank FROM lv
