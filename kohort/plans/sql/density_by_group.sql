-- density_by_group: reference statement over the raw tables (DuckDB dialect)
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
s AS (SELECT event, count(*) AS n, stddev_samp(time) AS sd, min(time) AS lo, max(time) AS hi FROM frame GROUP BY event HAVING count(*) >= 2 AND stddev_samp(time) > 0),
g AS (SELECT s.*, k.point, s.lo + (k.point - 1) * (s.hi - s.lo) / 99.0 AS x, s.sd * pow(s.n, -0.2) AS h FROM s, range(1, 101) k(point))
SELECT g.event, g.point::INT AS point, g.x, sum(exp(-0.5 * pow((g.x - f.time) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN frame f USING (event) GROUP BY g.event, g.point, g.x, g.n, g.h
