-- ingest_vaccinations: reference statement over the raw tables (DuckDB dialect)
SELECT patient_id, try_strptime(CAST(dose_date AS VARCHAR), '%Y%m%d')::DATE AS dose_date, product, min(extracted_at) AS first_extracted_at
FROM vaccinations GROUP BY patient_id, try_strptime(CAST(dose_date AS VARCHAR), '%Y%m%d')::DATE, product
