-- lab_panel_wide: reference statement over the raw tables (DuckDB dialect)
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
SELECT patient_id, stay_id, max(CASE WHEN lab_name = 'lab_alt' THEN value END) AS lab_alt, max(CASE WHEN lab_name = 'lab_ast' THEN value END) AS lab_ast, max(CASE WHEN lab_name = 'lab_creatinine' THEN value END) AS lab_creatinine, max(CASE WHEN lab_name = 'lab_crp' THEN value END) AS lab_crp, max(CASE WHEN lab_name = 'lab_ddimer' THEN value END) AS lab_ddimer, max(CASE WHEN lab_name = 'lab_glucose' THEN value END) AS lab_glucose, max(CASE WHEN lab_name = 'lab_hct' THEN value END) AS lab_hct, max(CASE WHEN lab_name = 'lab_hemoglobin' THEN value END) AS lab_hemoglobin, max(CASE WHEN lab_name = 'lab_inr' THEN value END) AS lab_inr, max(CASE WHEN lab_name = 'lab_ldh' THEN value END) AS lab_ldh, max(CASE WHEN lab_name = 'lab_leukocyte' THEN value END) AS lab_leukocyte, max(CASE WHEN lab_name = 'lab_lymphocyte' THEN value END) AS lab_lymphocyte, max(CASE WHEN lab_name = 'lab_lymphocyte_percentage' THEN value END) AS lab_lymphocyte_percentage, max(CASE WHEN lab_name = 'lab_mch' THEN value END) AS lab_mch, max(CASE WHEN lab_name = 'lab_mcv' THEN value END) AS lab_mcv, max(CASE WHEN lab_name = 'lab_neutrophil' THEN value END) AS lab_neutrophil, max(CASE WHEN lab_name = 'lab_neutrophil_percentage' THEN value END) AS lab_neutrophil_percentage, max(CASE WHEN lab_name = 'lab_platelet' THEN value END) AS lab_platelet, max(CASE WHEN lab_name = 'lab_potassium' THEN value END) AS lab_potassium, max(CASE WHEN lab_name = 'lab_prothrombin' THEN value END) AS lab_prothrombin, max(CASE WHEN lab_name = 'lab_rbc' THEN value END) AS lab_rbc, max(CASE WHEN lab_name = 'lab_sodium' THEN value END) AS lab_sodium, max(CASE WHEN lab_name = 'lab_urea' THEN value END) AS lab_urea FROM pick GROUP BY patient_id, stay_id
