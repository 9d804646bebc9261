-- unlinked_patients: reference statement over the raw tables (DuckDB dialect)
SELECT patient_id, 'patients_only' AS side, 0::BIGINT AS stays FROM (SELECT DISTINCT patient_id FROM patients)
WHERE patient_id NOT IN (SELECT patient_id FROM admissions WHERE patient_id IS NOT NULL)
UNION ALL
SELECT patient_id, 'admissions_only', count(*)::BIGINT FROM admissions
WHERE patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) GROUP BY patient_id
