-- kaplan_meier: reference statement over the raw tables (DuckDB dialect)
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
c AS (SELECT sex_code, time, count(*) AS n_rows, sum(event) AS n_event FROM frame GROUP BY sex_code, time),
r AS (SELECT *, sum(n_rows) OVER (PARTITION BY sex_code ORDER BY time DESC) AS n_risk FROM c),
k AS (
    SELECT *, exp(sum(ln(CASE WHEN n_risk > n_event THEN 1 - n_event / n_risk END)) OVER w) AS s_pos,
           max(CASE WHEN n_risk = n_event THEN 1 ELSE 0 END) OVER w AS hit_zero,
           sum(CASE WHEN n_risk > n_event THEN n_event / (n_risk * (n_risk - n_event)) END) OVER w AS gw2
    FROM r WINDOW w AS (PARTITION BY sex_code ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT sex_code, time, n_risk::BIGINT AS n_risk, n_event::BIGINT AS n_event, (n_rows - n_event)::BIGINT AS n_censor,
       CASE WHEN hit_zero = 1 THEN 0.0 ELSE s_pos END AS surv,
       CASE WHEN hit_zero = 1 THEN NULL ELSE sqrt(gw2) END AS greenwood,
       CASE WHEN hit_zero = 1 THEN NULL ELSE s_pos * exp(-1.959964 * sqrt(gw2)) END AS lower,
       CASE WHEN hit_zero = 1 THEN NULL ELSE least(1.0, s_pos * exp(1.959964 * sqrt(gw2))) END AS upper
FROM k
