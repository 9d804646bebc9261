-- condition_coverage_by_hospital: reference statement over the raw tables (DuckDB dialect)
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
cov AS (
    SELECT i.center, coalesce(h.province, i.center) AS province, count(*) AS patients,
           count(*) FILTER (WHERE i.patient_id NOT IN (SELECT patient_id FROM chronic_conditions)) AS missing
    FROM idx i LEFT JOIN hospitals h ON h.center_name = i.center
    GROUP BY i.center, coalesce(h.province, i.center)
)
SELECT center, province, patients::BIGINT AS patients, round(100.0 * missing / patients, 2) AS missing_pct,
       CASE WHEN 100.0 * missing / patients > 50 THEN 1 ELSE 0 END AS dropped
FROM cov
