-- categorical_summary: reference statement over the raw tables (DuckDB dialect)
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
    SELECT 'sex_code' AS variable, CAST(sex_code AS VARCHAR) AS level, CAST(event AS VARCHAR) AS grp FROM frame WHERE sex_code IS NOT NULL
    UNION ALL SELECT 'icu_flag', CAST(icu_flag AS VARCHAR), CAST(event AS VARCHAR) FROM frame WHERE icu_flag IS NOT NULL
),
cells AS (
    SELECT variable, level, grp, count(*) AS n FROM longv GROUP BY ALL
    UNION ALL SELECT variable, level, 'Overall', count(*) FROM longv GROUP BY ALL
),
grid AS (SELECT DISTINCT variable, level, g.grp FROM longv, (VALUES ('0'), ('1'), ('Overall')) g(grp))
SELECT g.variable, g.level, g.grp, coalesce(c.n, 0)::BIGINT AS n,
       round(100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.variable, g.grp), 1) AS pct
FROM grid g LEFT JOIN cells c USING (variable, level, grp)
