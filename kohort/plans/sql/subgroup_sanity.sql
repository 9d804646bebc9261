-- subgroup_sanity: reference statement over the raw tables (DuckDB dialect)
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
grp(min_age, start_d) AS (VALUES (80, DATE '2020-12-27'), (70, DATE '2021-04-05'), (60, DATE '2021-05-03'), (40, DATE '2021-06-01'), (18, DATE '2021-07-20')),
m AS (SELECT f.*, CAST(g.min_age AS VARCHAR) AS min_age FROM frame f JOIN grp g ON f.age >= g.min_age AND f.adm_d >= g.start_d + 14)
SELECT min_age, count(*)::BIGINT AS rows, min(adm_d) AS first_admission, max(adm_d) AS last_admission,
       count(*) FILTER (WHERE adm_d IS NULL)::BIGINT AS missing_admission, count(*) FILTER (WHERE dis_d IS NULL)::BIGINT AS missing_discharge,
       count(DISTINCT center)::BIGINT AS hospitals
FROM m GROUP BY min_age
UNION ALL
SELECT 'All', count(*), min(adm_d), max(adm_d), count(*) FILTER (WHERE adm_d IS NULL), count(*) FILTER (WHERE dis_d IS NULL), count(DISTINCT center) FROM m
