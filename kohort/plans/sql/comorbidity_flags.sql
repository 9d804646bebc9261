-- comorbidity_flags: reference statement over the raw tables (DuckDB dialect)
WITH pg AS (SELECT DISTINCT c.patient_id, g.group_name FROM chronic_conditions c JOIN condition_groups g ON c.condition_desc = g.condition_desc)
SELECT p.patient_id, max(CASE WHEN pg.group_name = 'pmhx_activecancer' THEN 1 ELSE 0 END)::INT AS pmhx_activecancer, max(CASE WHEN pg.group_name = 'pmhx_asthma' THEN 1 ELSE 0 END)::INT AS pmhx_asthma, max(CASE WHEN pg.group_name = 'pmhx_chf' THEN 1 ELSE 0 END)::INT AS pmhx_chf, max(CASE WHEN pg.group_name = 'pmhx_chronicliver' THEN 1 ELSE 0 END)::INT AS pmhx_chronicliver, max(CASE WHEN pg.group_name = 'pmhx_ckd' THEN 1 ELSE 0 END)::INT AS pmhx_ckd, max(CASE WHEN pg.group_name = 'pmhx_copd' THEN 1 ELSE 0 END)::INT AS pmhx_copd, max(CASE WHEN pg.group_name = 'pmhx_dementia' THEN 1 ELSE 0 END)::INT AS pmhx_dementia, max(CASE WHEN pg.group_name = 'pmhx_diabetes' THEN 1 ELSE 0 END)::INT AS pmhx_diabetes, max(CASE WHEN pg.group_name = 'pmhx_hld' THEN 1 ELSE 0 END)::INT AS pmhx_hld, max(CASE WHEN pg.group_name = 'pmhx_htn' THEN 1 ELSE 0 END)::INT AS pmhx_htn, max(CASE WHEN pg.group_name = 'pmhx_ihd' THEN 1 ELSE 0 END)::INT AS pmhx_ihd, max(CASE WHEN pg.group_name = 'pmhx_obesity' THEN 1 ELSE 0 END)::INT AS pmhx_obesity, max(CASE WHEN pg.group_name = 'pmhx_stroke' THEN 1 ELSE 0 END)::INT AS pmhx_stroke, max(CASE WHEN pg.group_name = 'pmhx_tobacco' THEN 1 ELSE 0 END)::INT AS pmhx_tobacco
FROM (SELECT DISTINCT patient_id FROM patients) p LEFT JOIN pg USING (patient_id) GROUP BY p.patient_id
