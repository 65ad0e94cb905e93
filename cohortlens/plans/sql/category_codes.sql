-- Integer codes of each raw category column by binary order of its values.
WITH u AS (
  SELECT 'geslacht' AS column_name, geslacht AS value FROM clinical_raw
  UNION ALL SELECT 'pres_sympt' AS column_name, pres_sympt AS value FROM clinical_raw
  UNION ALL SELECT 'path_fract' AS column_name, path_fract AS value FROM clinical_raw
  UNION ALL SELECT 'location_extremity_no_extremity' AS column_name, location_extremity_no_extremity AS value FROM clinical_raw
  UNION ALL SELECT 'loc_prim_code' AS column_name, loc_prim_code AS value FROM clinical_raw
  UNION ALL SELECT 'diagnosis_high' AS column_name, diagnosis_high AS value FROM clinical_raw
  UNION ALL SELECT 'distant_meta_pres' AS column_name, distant_meta_pres AS value FROM clinical_raw
  UNION ALL SELECT 'size_primary_tumor' AS column_name, size_primary_tumor AS value FROM clinical_raw
  UNION ALL SELECT 'ctx_pre_op_new' AS column_name, ctx_pre_op_new AS value FROM clinical_raw
  UNION ALL SELECT 'huvos' AS column_name, huvos AS value FROM clinical_raw
), v AS (
  SELECT DISTINCT column_name,
    CASE WHEN value IS NULL OR regexp_full_match(value, '\s*') THEN 'unknown' ELSE value END AS value
  FROM u
)
SELECT column_name, value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY CAST(value AS BLOB)) - 1 AS INTEGER) AS code
FROM v
