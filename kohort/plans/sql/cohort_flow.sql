-- cohort_flow: reference statement over the raw tables (DuckDB dialect)
WITH patd AS (SELECT DISTINCT * FROM patients),
adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM (SELECT DISTINCT * FROM admissions)
),
idx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.patient_id
                   ORDER BY a.adm_d DESC, a.dis_d DESC NULLS LAST, a.stay_id DESC) AS rn
        FROM adm a
        WHERE a.adm_d IS NOT NULL AND a.patient_id IN (SELECT patient_id FROM patd)
    ) WHERE rn = 1
),
cov AS (
    SELECT i.center, count(*) AS patients,
           count(*) FILTER (WHERE i.patient_id NOT IN (SELECT patient_id FROM chronic_conditions)) AS missing
    FROM idx i GROUP BY i.center
),
s2 AS (SELECT i.* FROM idx i WHERE i.center NOT IN (SELECT center FROM cov WHERE 100.0 * missing / patients > 50)),
s3 AS (
    SELECT s.*, (year(s.adm_d) - year(try_strptime(CAST(p.birth_date AS VARCHAR), '%Y%m%d')::DATE) - CASE WHEN month(s.adm_d) * 100 + day(s.adm_d) < month(try_strptime(CAST(p.birth_date AS VARCHAR), '%Y%m%d')::DATE) * 100 + day(try_strptime(CAST(p.birth_date AS VARCHAR), '%Y%m%d')::DATE) THEN 1 ELSE 0 END) AS age, try_strptime(CAST(p.death_date AS VARCHAR), '%Y%m%d')::DATE AS death_d, try_strptime(CAST(p.death_date AS VARCHAR), '%Y%m%d')::DATE - s.dis_d AS g
    FROM s2 s JOIN patd p USING (patient_id)
),
s3b AS (SELECT *, CASE WHEN g BETWEEN -365 AND 30 THEN 1 ELSE 0 END AS outcome FROM s3 WHERE g IS NULL OR g >= -365),
s3c AS (SELECT *, CASE WHEN outcome = 1 THEN death_d - adm_d ELSE dis_d - adm_d END AS inpatient FROM s3b),
s4 AS (SELECT * FROM s3c WHERE age >= 18),
s5 AS (SELECT * FROM s4 WHERE inpatient >= 0),
s6 AS (SELECT * FROM s5 WHERE adm_d IS NOT NULL AND outcome IS NOT NULL),
s7 AS (
    SELECT s.* FROM s6 s LEFT JOIN hospital_aliases al ON s.center = al.alias_name
    WHERE coalesce(al.center_name, s.center) IN (SELECT center_name FROM hospitals)
),
s8 AS (SELECT s.*, CASE WHEN s.outcome = 1 THEN s.death_d - s.adm_d ELSE s.inpatient + 30 END AS followup FROM s7 s
    WHERE coalesce((SELECT split_part(w.period_name, ' ', 2) FROM waves w WHERE s.adm_d BETWEEN w.start_date AND w.end_date ORDER BY w.start_date LIMIT 1), 'Unknown') NOT IN ('1', '2', 'Unknown')),
lim AS (SELECT quantile_cont(CAST(followup AS DOUBLE), 0.995) AS v FROM s8),
s9 AS (SELECT * FROM s8 WHERE followup < (SELECT v FROM lim)),
c AS (
    SELECT 0 AS step, 'linked_stays' AS stage, (SELECT count(*) FROM adm WHERE patient_id IN (SELECT patient_id FROM patd)) AS rows
    UNION ALL SELECT 1, 'last_stay_per_patient', (SELECT count(*) FROM idx)
    UNION ALL SELECT 2, 'hospitals_with_condition_records', (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'death_window', (SELECT count(*) FROM s3b)
    UNION ALL SELECT 4, 'adult', (SELECT count(*) FROM s4)
    UNION ALL SELECT 5, 'stay_nonnegative', (SELECT count(*) FROM s5)
    UNION ALL SELECT 6, 'admission_and_outcome_present', (SELECT count(*) FROM s6)
    UNION ALL SELECT 7, 'known_hospital_type', (SELECT count(*) FROM s7)
    UNION ALL SELECT 8, 'post_vaccine_waves', (SELECT count(*) FROM s8)
    UNION ALL SELECT 9, 'followup_tail_trimmed', (SELECT count(*) FROM s9)
)
SELECT step, stage, coalesce(lag(rows) OVER (ORDER BY step) - rows, 0)::BIGINT AS removed, rows::BIGINT AS rows FROM c
