-- recurrence_shares: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
per AS (SELECT patient_id, CASE WHEN max(adm_d) - min(adm_d) >= 50 THEN 1 ELSE 0 END AS recurrent FROM adm
    WHERE adm_d IS NOT NULL AND patient_id IN (SELECT patient_id FROM patients) GROUP BY patient_id)
SELECT recurrent, count(*)::BIGINT AS patients, round(100.0 * count(*) / sum(count(*)) OVER (), 3) AS pct FROM per GROUP BY recurrent
