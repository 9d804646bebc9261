-- stratified_histogram: reference statement over the raw tables (DuckDB dialect)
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
r AS (
    SELECT event, CASE WHEN min(time) = max(time) THEN min(time) - 0.5 ELSE min(time) END AS lo,
           CASE WHEN min(time) = max(time) THEN max(time) + 0.5 ELSE max(time) END AS hi
    FROM frame GROUP BY event
),
bins AS (SELECT r.event, k.bin, r.lo, (r.hi - r.lo) / 30 AS w FROM r, range(1, 31) k(bin)),
c AS (SELECT f.event, least(CAST(floor((f.time - r.lo) / ((r.hi - r.lo) / 30)) AS INTEGER) + 1, 30) AS bin, count(*) AS n FROM frame f JOIN r USING (event) GROUP BY ALL)
SELECT b.event, b.bin::INT AS bin, b.lo + (b.bin - 1) * b.w AS bin_lo, b.lo + b.bin * b.w AS bin_hi, coalesce(c.n, 0)::BIGINT AS rows FROM bins b LEFT JOIN c USING (event, bin)
