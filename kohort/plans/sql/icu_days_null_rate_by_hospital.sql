-- icu_days_null_rate_by_hospital: reference statement over the raw tables (DuckDB dialect)
SELECT trim(center_name) AS center, count(*)::BIGINT AS stays,
       round_even(100.0 * count(*) FILTER (WHERE icu_days IS NULL OR isnan(icu_days)) / count(*), 1) AS null_pct
FROM admissions GROUP BY trim(center_name)
