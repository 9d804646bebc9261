-- lab_course_by_stay: reference statement over the raw tables (DuckDB dialect)
WITH results AS (
    SELECT r.patient_id, n.lab_name, try_strptime(CAST(r.draw_date AS VARCHAR), '%Y%m%d')::DATE AS day,
           TRY_CAST(CASE WHEN regexp_full_match(trim(replace(r.value_text, ',', '.')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                         THEN trim(replace(r.value_text, ',', '.')) END AS DOUBLE) AS value
    FROM (SELECT DISTINCT * FROM lab_results) r JOIN analytes n ON n.analyte_desc = trim(r.analyte_desc)
),
stays AS (
    SELECT stay_id, patient_id, try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d,
           try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
drawn AS (
    SELECT s.stay_id, r.lab_name, r.day, r.value
    FROM stays s JOIN results r ON r.patient_id = s.patient_id AND r.day BETWEEN s.adm_d AND s.dis_d
    WHERE r.value >= 0
),
days AS (
    SELECT stay_id, lab_name, day, count(*) AS n, avg(value) AS mean, min(value) AS low, max(value) AS high
    FROM drawn GROUP BY stay_id, lab_name, day
)
SELECT stay_id, lab_name, sum(n)::BIGINT AS results, count(*) AS draw_days, arg_min(mean, day) AS first_value, arg_max(mean, day) AS last_value,
       min(low) AS lowest, max(high) AS highest,
       CASE WHEN count(*) > 1 THEN round(regr_slope(mean, day - DATE '2020-01-01'), 6) END AS slope
FROM days GROUP BY stay_id, lab_name
