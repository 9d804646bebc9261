-- ingest_patients: reference statement over the raw tables (DuckDB dialect)
SELECT patient_id, try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d')::DATE AS birth_date, sex_code AS sex, try_strptime(CAST(death_date AS VARCHAR), '%Y%m%d')::DATE AS death_date,
       CASE WHEN (birth_date IS NOT NULL AND birth_date <> -1 AND try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d')::DATE IS NULL)
              OR (death_date IS NOT NULL AND death_date <> -1 AND try_strptime(CAST(death_date AS VARCHAR), '%Y%m%d')::DATE IS NULL) THEN 1 ELSE 0 END AS bad_date
FROM (SELECT DISTINCT * FROM patients)
