-- impossible_event_dates: reference statement over the raw tables (DuckDB dialect)
WITH people AS (
    SELECT DISTINCT patient_id, try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d')::DATE AS birth, try_strptime(CAST(death_date AS VARCHAR), '%Y%m%d')::DATE AS death, TRUE AS known FROM patients
),
events AS (
    SELECT 'admissions' AS table_name, patient_id, try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS event_d FROM admissions
    UNION ALL SELECT 'chronic_conditions' AS table_name, patient_id, try_strptime(CAST(onset_date AS VARCHAR), '%Y%m%d')::DATE AS event_d FROM chronic_conditions
    UNION ALL SELECT 'lab_results' AS table_name, patient_id, try_strptime(CAST(draw_date AS VARCHAR), '%Y%m%d')::DATE AS event_d FROM lab_results
    UNION ALL SELECT 'vaccinations' AS table_name, patient_id, try_strptime(CAST(dose_date AS VARCHAR), '%Y%m%d')::DATE AS event_d FROM vaccinations
)
SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE known IS NULL) AS no_patient,
       count(*) FILTER (WHERE known AND event_d IS NULL) AS no_date,
       count(*) FILTER (WHERE event_d < birth) AS before_birth, count(*) FILTER (WHERE event_d > death) AS after_death
FROM events LEFT JOIN people USING (patient_id) GROUP BY table_name
