-- protection_level_shares: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
idx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.patient_id
                   ORDER BY a.adm_d DESC, a.dis_d DESC NULLS LAST, a.stay_id DESC) AS rn
        FROM adm a
        WHERE a.adm_d IS NOT NULL AND a.patient_id IN (SELECT patient_id FROM patients)
    ) WHERE rn = 1
),
doses AS (SELECT DISTINCT patient_id, try_strptime(CAST(dose_date AS VARCHAR), '%Y%m%d')::DATE AS dose_d FROM vaccinations),
prot AS (
    SELECT i.patient_id, i.stay_id, count(d.dose_d) AS num_shots, max(d.dose_d) AS last_d, i.adm_d,
           i.patient_id IN (SELECT patient_id FROM vaccinations) AS has_rec
    FROM idx i LEFT JOIN doses d ON d.patient_id = i.patient_id AND d.dose_d + 14 < i.adm_d
    GROUP BY i.patient_id, i.stay_id, i.adm_d
),
st AS (
    SELECT *, CASE WHEN NOT has_rec THEN 'Unprotected'
                   WHEN num_shots >= 3 AND adm_d - last_d <= 180 THEN 'Protected'
                   WHEN num_shots BETWEEN 1 AND 2 AND adm_d - last_d > 180 THEN 'Incomplete' END AS status
    FROM prot
)
SELECT status, count(*)::BIGINT AS patients, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct FROM st WHERE status IS NOT NULL GROUP BY status
