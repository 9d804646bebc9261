-- profile_columns: reference statement over the raw tables (DuckDB dialect)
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
    SELECT 'time' AS column_name, CAST(time AS DOUBLE) AS v FROM frame UNION ALL SELECT 'event', event FROM frame
    UNION ALL SELECT 'age', age FROM frame UNION ALL SELECT 'icu_flag', icu_flag FROM frame UNION ALL SELECT 'sex_code', sex_code FROM frame
),
m AS (SELECT column_name, v, count(*) AS c FROM longv WHERE v IS NOT NULL GROUP BY ALL),
mode_ AS (SELECT column_name, arg_max(v, (c, -v)) AS mode FROM m GROUP BY column_name),
mom AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing, count(DISTINCT v)::BIGINT AS distinct_values, avg(v) AS mean, stddev_samp(v) AS sd, var_pop(v) AS m2 FROM longv GROUP BY column_name),
m3 AS (SELECT l.column_name, avg(pow(l.v - o.mean, 3)) AS m3 FROM longv l JOIN mom o USING (column_name) WHERE l.v IS NOT NULL GROUP BY l.column_name)
SELECT o.column_name, o.missing, o.distinct_values, d.mode, o.mean, o.sd, CASE WHEN o.m2 > 0 THEN m3.m3 / pow(o.m2, 1.5) END AS skewness
FROM mom o JOIN mode_ d USING (column_name) JOIN m3 USING (column_name)
