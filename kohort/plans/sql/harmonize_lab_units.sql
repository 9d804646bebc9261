-- harmonize_lab_units: reference statement over the raw tables (DuckDB dialect)
WITH parsed AS (
    SELECT p.result_id, n.lab_name, u.lab_name AS known, u.factor,
           replace(lower(trim(p.unit_text)), 'µ', 'μ') AS unit,
           replace(lower(trim(u.standard_unit)), 'µ', 'μ') AS standard, replace(lower(trim(u.other_unit)), 'µ', 'μ') AS other,
           TRY_CAST(CASE WHEN regexp_full_match(trim(replace(p.value_text, ',', '.')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                         THEN trim(replace(p.value_text, ',', '.')) END AS DOUBLE) AS number
    FROM partner_labs p LEFT JOIN analytes n ON n.analyte_desc = trim(p.analyte_desc) LEFT JOIN lab_units u ON u.lab_name = n.lab_name
),
judged AS (
    SELECT *, CASE WHEN known IS NULL THEN 'unknown analyte' WHEN number IS NULL OR number < 0 THEN 'no number'
                   WHEN unit IS NULL OR unit NOT IN (standard, other) THEN 'unknown unit' ELSE 'ok' END AS status
    FROM parsed
)
SELECT result_id, lab_name, CASE WHEN status = 'ok' THEN CASE WHEN unit = standard THEN number ELSE number * factor END END AS value, status
FROM judged
