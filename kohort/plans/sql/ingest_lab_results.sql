-- ingest_lab_results: reference statement over the raw tables (DuckDB dialect)
WITH labs AS (
    SELECT DISTINCT patient_id, draw_date, analyte_desc, value_text, extracted_at FROM lab_results
),
typed_labs AS (
    SELECT l.patient_id, try_strptime(CAST(l.draw_date AS VARCHAR), '%Y%m%d')::DATE AS draw_d, trim(l.analyte_desc) AS analyte, an.lab_name, l.value_text, l.extracted_at,
           CASE WHEN regexp_matches(trim(replace(l.value_text, ',', '.')), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                 AND TRY_CAST(trim(replace(l.value_text, ',', '.')) AS DOUBLE) >= 0
                THEN TRY_CAST(trim(replace(l.value_text, ',', '.')) AS DOUBLE) END AS value
    FROM labs l LEFT JOIN analytes an ON trim(l.analyte_desc) = an.analyte_desc
)
SELECT patient_id, draw_d AS draw_date, analyte, lab_name, value, CASE WHEN value IS NOT NULL THEN 1 ELSE 0 END AS is_numeric, extracted_at FROM typed_labs
