-- standardized_mortality_by_hospital: reference statement over the raw tables (DuckDB dialect)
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
stays AS (
    SELECT hospital, CASE WHEN g <= 30 THEN 1 ELSE 0 END AS died,
           sex_code, floor(date_sub('year', birth, adm_d) / 10) AS band
    FROM idx WHERE birth IS NOT NULL AND dis_d IS NOT NULL AND (g IS NULL OR g >= -365)
),
expected AS (SELECT *, avg(died) OVER (PARTITION BY sex_code, band) AS share FROM stays)
SELECT hospital AS center, count(*) AS patients, sum(died)::BIGINT AS deaths, sum(share) AS expected,
       CASE WHEN sum(share) > 0 THEN sum(died) / sum(share) END AS smr
FROM expected GROUP BY hospital
