-- survival_at_days: reference statement over the raw tables (DuckDB dialect)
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
c AS (SELECT sex_code, time, count(*) AS n_rows, sum(event) AS d FROM frame GROUP BY sex_code, time),
r AS (SELECT *, sum(n_rows) OVER (PARTITION BY sex_code ORDER BY time DESC) AS n_risk FROM c),
days(day) AS (VALUES (7), (14), (30), (60), (90)),
s AS (SELECT DISTINCT sex_code FROM frame)
SELECT s.sex_code, days.day,
       (SELECT count(*) FROM frame f WHERE f.sex_code = s.sex_code AND f.time >= days.day)::BIGINT AS n_risk,
       (SELECT count(*) FROM frame f WHERE f.sex_code = s.sex_code AND f.event = 1 AND f.time <= days.day)::BIGINT AS events,
       coalesce((SELECT CASE WHEN bool_or(r.n_risk = r.d) THEN 0.0 ELSE exp(sum(ln(1 - r.d / r.n_risk))) END FROM r WHERE r.sex_code = s.sex_code AND r.time <= days.day), 1.0) AS surv
FROM s, days
