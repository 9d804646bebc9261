-- lab_late_arrivals: reference statement over the raw tables (DuckDB dialect)
WITH d AS (
    SELECT trim(analyte_desc) AS analyte, CAST(timezone('UTC', extracted_at) AS DATE) - try_strptime(CAST(draw_date AS VARCHAR), '%Y%m%d')::DATE AS delay
    FROM (SELECT DISTINCT * FROM lab_results) WHERE try_strptime(CAST(draw_date AS VARCHAR), '%Y%m%d')::DATE IS NOT NULL
)
SELECT analyte, count(*)::BIGINT AS rows, count(*) FILTER (WHERE delay > 14)::BIGINT AS late_rows,
       round(100.0 * count(*) FILTER (WHERE delay > 14) / count(*), 2) AS late_pct, max(delay)::INT AS max_delay_days
FROM d GROUP BY analyte
