-- admission_wave: reference statement over the raw tables (DuckDB dialect)
WITH adm AS (
    SELECT stay_id, patient_id, center_name, trim(center_name) AS center, icu_flag,
           CASE WHEN isnan(icu_days) THEN NULL ELSE icu_days END AS icu_days,
           try_strptime(CAST(admission_date AS VARCHAR), '%Y%m%d')::DATE AS adm_d, try_strptime(CAST(discharge_date AS VARCHAR), '%Y%m%d')::DATE AS dis_d
    FROM admissions
),
lab AS (SELECT stay_id, coalesce((SELECT split_part(w.period_name, ' ', 2) FROM waves w WHERE a.adm_d BETWEEN w.start_date AND w.end_date ORDER BY w.start_date LIMIT 1), 'Unknown') AS wave FROM adm a)
SELECT stay_id, wave, CASE WHEN wave = '1' THEN 1 ELSE 0 END AS wave_1, CASE WHEN wave = '2' THEN 1 ELSE 0 END AS wave_2, CASE WHEN wave = '3' THEN 1 ELSE 0 END AS wave_3, CASE WHEN wave = '4' THEN 1 ELSE 0 END AS wave_4, CASE WHEN wave = '5' THEN 1 ELSE 0 END AS wave_5, CASE WHEN wave = '6' THEN 1 ELSE 0 END AS wave_6, CASE WHEN wave = '7' THEN 1 ELSE 0 END AS wave_7 FROM lab
