-- mortality_by_wave: reference statement over the raw tables (DuckDB dialect)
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
lab AS (SELECT f.*, (SELECT split_part(w.period_name, ' ', 2) FROM waves w WHERE f.adm_d BETWEEN w.start_date AND w.end_date ORDER BY w.start_date LIMIT 1) AS wave FROM frame f),
grid AS (SELECT split_part(period_name, ' ', 2) AS wave, e.event FROM waves, (VALUES (0), (1)) e(event)),
c AS (SELECT wave, event, count(*) AS n FROM lab WHERE wave IS NOT NULL GROUP BY ALL)
SELECT g.wave, g.event, coalesce(c.n, 0)::BIGINT AS rows,
       coalesce(round(100.0 * coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.wave), 0), 3), 0.0) AS pct
FROM grid g LEFT JOIN c USING (wave, event)
