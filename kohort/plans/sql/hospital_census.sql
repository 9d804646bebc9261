-- hospital_census: reference statement over the raw tables (DuckDB dialect)
WITH stays AS (
    SELECT coalesce(l.center_name, trim(a.center_name)) AS center, a.patient_id, a.icu_flag,
           try_strptime(CAST(a.admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d,
           try_strptime(CAST(a.discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions a LEFT JOIN hospital_aliases l ON l.alias_name = trim(a.center_name)
),
nights AS (
    SELECT center, patient_id, icu_flag, unnest(range(adm_d, dis_d, INTERVAL 1 DAY))::DATE AS day
    FROM stays WHERE dis_d > adm_d
)
SELECT center, day, count(DISTINCT patient_id) AS patients, count(DISTINCT CASE WHEN icu_flag = 1 THEN patient_id END) AS icu_patients
FROM nights GROUP BY center, day
