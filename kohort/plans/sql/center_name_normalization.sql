-- center_name_normalization: reference statement over the raw tables (DuckDB dialect)
WITH canon(alias_name, canonical) AS (SELECT alias_name, center_name FROM hospital_aliases),
raw AS (SELECT center_name AS raw_name, count(*) AS stays FROM admissions GROUP BY center_name)
SELECT r.raw_name, coalesce(c.canonical, trim(r.raw_name)) AS center, r.stays::BIGINT AS stays,
       CASE WHEN coalesce(c.canonical, trim(r.raw_name)) IN (SELECT center_name FROM hospitals) THEN 1 ELSE 0 END AS matched
FROM raw r LEFT JOIN canon c ON trim(r.raw_name) = c.alias_name
