-- anonymized_release: reference statement over the raw tables (DuckDB dialect)
WITH stays AS (
    SELECT a.patient_id, coalesce(l.center_name, trim(a.center_name)) AS center, a.stay_id,
           try_strptime(CAST(a.admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(a.discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions a LEFT JOIN hospital_aliases l ON l.alias_name = trim(a.center_name)
),
people AS (
    SELECT p.patient_id, p.sex_code, year(try_strptime(CAST(p.birth_date AS VARCHAR), '%Y%m%d')) AS born, s.adm_d, s.center, h.province,
           coalesce(try_strptime(CAST(p.death_date AS VARCHAR), '%Y%m%d')::DATE - s.dis_d BETWEEN -365 AND 30, false)::INT AS died
    FROM patients p
    JOIN (SELECT * FROM stays WHERE adm_d IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY adm_d DESC, dis_d DESC NULLS LAST, stay_id DESC) = 1) s USING (patient_id)
    LEFT JOIN hospitals h ON h.center_name = s.center
),
first AS (
    SELECT *, count(*) OVER (PARTITION BY sex_code, born // 5, date_trunc('month', adm_d), center) AS n FROM people
),
second AS (
    SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY sex_code, born // 10, date_trunc('quarter', adm_d), province) AS n FROM first WHERE n < 10
),
third AS (
    SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY sex_code, born // 20, date_trunc('year', adm_d)) AS n FROM second WHERE n < 10
),
released AS (
    SELECT 1 AS level, sex_code, born // 5 * 5 AS born_from, date_trunc('month', adm_d)::DATE AS period_from, center AS place, died FROM first WHERE n >= 10
    UNION ALL
    SELECT 2, sex_code, born // 10 * 10, date_trunc('quarter', adm_d)::DATE, province, died FROM second WHERE n >= 10
    UNION ALL
    SELECT 3, sex_code, born // 20 * 20, date_trunc('year', adm_d)::DATE, NULL, died FROM third WHERE n >= 10
    UNION ALL
    SELECT 4, NULL, NULL, NULL, NULL, died FROM third WHERE n < 10
)
SELECT level, sex_code, born_from::INT AS born_from, period_from, place, count(*) AS patients, sum(died)::BIGINT AS deaths
FROM released GROUP BY ALL
