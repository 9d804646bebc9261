-- continuous_summary: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
pat AS (
    SELECT patient_id, sex_code, try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d')::DATE AS birth_d, try_strptime(CAST(death_date AS VARCHAR), '%Y%m%d')::DATE AS death_d
    FROM patients
),
frame AS (
    SELECT a.*, p.sex_code, p.birth_d, p.death_d,
           CASE WHEN p.death_d BETWEEN a.adm_d AND a.dis_d + 30 THEN 1 ELSE 0 END AS event,
           CASE WHEN p.death_d BETWEEN a.adm_d AND a.dis_d + 30 THEN p.death_d - a.adm_d
                ELSE a.dis_d - a.adm_d + 30 END AS time,
           (year(a.adm_d) - year(p.birth_d) - CASE WHEN month(a.adm_d) * 100 + day(a.adm_d) < month(p.birth_d) * 100 + day(p.birth_d) THEN 1 ELSE 0 END) AS age
    FROM adm a JOIN pat p USING (patient_id)
    WHERE a.dis_d >= a.adm_d
),
longv AS (
    SELECT 'age' AS variable, CAST(event AS VARCHAR) AS grp, CAST(age AS DOUBLE) AS v FROM frame
    UNION ALL SELECT 'time', CAST(event AS VARCHAR), CAST(time AS DOUBLE) FROM frame
),
both_ AS (SELECT variable, grp, v FROM longv UNION ALL SELECT variable, 'Overall', v FROM longv),
s AS (
    SELECT variable, grp, count(v)::BIGINT AS n, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing,
           quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
    FROM both_ GROUP BY variable, grp
)
SELECT *, printf('%.1f', round(median, 1)) || ' [' || printf('%.1f', round(q1, 1)) || ',' || printf('%.1f', round(q3, 1)) || ']' AS cell FROM s
