-- multi_stay_share_by_hospital: reference statement over the raw tables (DuckDB dialect)
WITH per AS (SELECT patient_id, CASE WHEN count(*) >= 2 THEN 1 ELSE 0 END AS multi FROM admissions GROUP BY patient_id),
pairs AS (SELECT DISTINCT trim(center_name) AS center, patient_id FROM admissions)
SELECT center, count(*)::BIGINT AS patients, sum(multi)::BIGINT AS multi_stay, round(100.0 * sum(multi) / count(*), 2) AS multi_pct
FROM pairs JOIN per USING (patient_id) GROUP BY center
