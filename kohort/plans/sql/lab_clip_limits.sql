-- lab_clip_limits: reference statement over the raw tables (DuckDB dialect)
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
labs AS (
    SELECT DISTINCT patient_id, draw_date, analyte_desc, value_text, extracted_at FROM lab_results
),
typed_labs AS (
    SELECT l.patient_id, try_strptime(CAST(l.draw_date AS VARCHAR), '%Y%m%d')::DATE AS draw_d, trim(l.analyte_desc) AS analyte, an.lab_name, l.value_text, l.extracted_at,
           CASE WHEN regexp_matches(trim(replace(l.value_text, ',', '.')), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                 AND TRY_CAST(trim(replace(l.value_text, ',', '.')) AS DOUBLE) >= 0
                THEN TRY_CAST(trim(replace(l.value_text, ',', '.')) AS DOUBLE) END AS value
    FROM labs l LEFT JOIN analytes an ON trim(l.analyte_desc) = an.analyte_desc
),
cand AS (
    SELECT l.*, i.stay_id, i.adm_d, l.draw_d - i.adm_d AS gap
    FROM typed_labs l JOIN idx i USING (patient_id)
    WHERE l.lab_name IS NOT NULL AND l.draw_d IS NOT NULL AND l.draw_d <= i.adm_d + 2
),
pick AS (
    SELECT patient_id, stay_id, lab_name,
           arg_min(value, (abs(gap), -gap, value)) AS value
    FROM cand WHERE value IS NOT NULL GROUP BY patient_id, stay_id, lab_name
)
SELECT lab_name, count(value)::BIGINT AS n, quantile_cont(value, 0.025) AS lower, quantile_cont(value, 0.975) AS upper FROM pick GROUP BY lab_name
