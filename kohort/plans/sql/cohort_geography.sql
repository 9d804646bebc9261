-- cohort_geography: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, trim(center_name) AS center, try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
people AS (
    SELECT DISTINCT patient_id, sex_code, try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d')::DATE AS birth, try_strptime(CAST(death_date AS VARCHAR), '%Y%m%d')::DATE AS death FROM patients
),
idx AS (
    SELECT a.*, p.sex_code, p.birth, p.death, p.death - a.dis_d AS g, coalesce(h.center_name, a.center) AS hospital
    FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY adm_d DESC, dis_d DESC NULLS LAST, stay_id DESC) AS rn
        FROM adm WHERE adm_d IS NOT NULL
    ) a
    JOIN people p USING (patient_id)
    LEFT JOIN hospital_aliases h ON h.alias_name = a.center
    WHERE a.rn = 1
),
cohort AS (
    SELECT patient_id, hospital, CASE WHEN g <= 30 THEN death - adm_d ELSE dis_d - adm_d + 30 END AS followup
    FROM idx WHERE dis_d >= adm_d AND (g IS NULL OR g >= -365)
)
SELECT c.patient_id, c.hospital AS center, coalesce(h.province, c.hospital) AS province
FROM cohort c LEFT JOIN hospitals h ON h.center_name = c.hospital
WHERE c.followup < (SELECT quantile_cont(followup, 0.995) FROM cohort)
