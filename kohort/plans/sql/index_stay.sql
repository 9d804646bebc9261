-- index_stay: reference statement over the raw tables (DuckDB dialect)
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
per AS (
    SELECT a.patient_id, count(*) AS stays, min(a.adm_d) AS first_d, max(a.adm_d) AS last_d,
           arg_max(a.icu_days, (a.adm_d, a.dis_d IS NOT NULL, a.dis_d, a.stay_id)) FILTER (WHERE a.icu_days IS NOT NULL) AS icu_last
    FROM adm a WHERE a.adm_d IS NOT NULL AND a.patient_id IN (SELECT patient_id FROM patients) GROUP BY a.patient_id
)
SELECT i.patient_id, i.stay_id, i.adm_d AS admission_date, i.dis_d AS discharge_date, p.stays::BIGINT AS stays, p.icu_last AS icu_days,
       CASE WHEN p.last_d - p.first_d >= 50 THEN 1 ELSE 0 END AS recurrent
FROM idx i JOIN per p USING (patient_id)
