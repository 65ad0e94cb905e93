-- Labelled subjects and label shares per sheet, fold and role.
WITH co AS (
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pat_nr ORDER BY exported_at DESC, huvos ASC NULLS FIRST, age_start ASC NULLS FIRST) AS rn
  FROM clinical_raw
), latest AS (SELECT * FROM ranked WHERE rn = 1),
ids AS (
  SELECT DISTINCT original_patientid AS pat_nr, printf('OS_%06d', trial_patientid) AS subject FROM id_lookup
),
included AS (
  SELECT DISTINCT subject FROM scan_inclusion
  WHERE lower(regexp_replace(included, '^\s+|\s+$', '', 'g')) = 'yes'
)
SELECT i.subject, l.pat_nr,
  CAST(trunc(CASE WHEN regexp_full_match(replace(regexp_replace(age_start, '^\s+|\s+$', '', 'g'), ',', '.'),
                                         '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(replace(regexp_replace(age_start, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS age,
  CASE WHEN geslacht IS NULL OR regexp_full_match(geslacht, '\s*') THEN 'unknown' ELSE regexp_replace(geslacht, '^\s+|\s+$', '', 'g') END AS sex,
  CASE WHEN pres_sympt IS NULL OR regexp_full_match(pres_sympt, '\s*') THEN 'unknown' ELSE regexp_replace(pres_sympt, '^\s+|\s+$', '', 'g') END AS pres_sympt,
  CASE WHEN location_extremity_no_extremity IS NULL OR regexp_full_match(location_extremity_no_extremity, '\s*') THEN 'unknown' ELSE regexp_replace(location_extremity_no_extremity, '^\s+|\s+$', '', 'g') END AS location,
  CASE WHEN loc_prim_code IS NULL OR regexp_full_match(loc_prim_code, '\s*') THEN 'unknown' ELSE regexp_replace(loc_prim_code, '^\s+|\s+$', '', 'g') END AS site,
  CASE WHEN diagnosis_high IS NULL OR regexp_full_match(diagnosis_high, '\s*') THEN 'unknown' ELSE regexp_replace(diagnosis_high, '^\s+|\s+$', '', 'g') END AS diagnosis,
  CASE WHEN distant_meta_pres IS NULL OR regexp_full_match(distant_meta_pres, '\s*') THEN 'unknown' ELSE regexp_replace(distant_meta_pres, '^\s+|\s+$', '', 'g') END AS metastasis,
  CASE WHEN size_primary_tumor IS NULL OR regexp_full_match(size_primary_tumor, '\s*') THEN 'unknown' ELSE regexp_replace(size_primary_tumor, '^\s+|\s+$', '', 'g') END AS tumor_size,
  CASE WHEN ctx_pre_op_new IS NULL OR regexp_full_match(ctx_pre_op_new, '\s*') THEN 'unknown' ELSE regexp_replace(ctx_pre_op_new, '^\s+|\s+$', '', 'g') END AS chemo,
  CASE WHEN contains(huvos, 'Good') THEN 'good' WHEN contains(lower(huvos), 'poor') THEN 'poor' END AS response
FROM latest l JOIN ids i ON i.pat_nr = l.pat_nr
WHERE i.subject IN (SELECT subject FROM included)
), lab AS (
  SELECT subject, min(CASE WHEN response = 'poor' THEN 1 ELSE 0 END) AS label FROM co WHERE response IS NOT NULL
  GROUP BY subject HAVING min(CASE WHEN response = 'poor' THEN 1 ELSE 0 END) = max(CASE WHEN response = 'poor' THEN 1 ELSE 0 END)
), cells AS (
  SELECT sheet, CAST(regexp_extract(col, '_(\d+)$', 1) AS INTEGER) AS fold, regexp_extract(col, '^(train|test)', 1) AS role,
         regexp_replace(id, '^\s+|\s+$', '', 'g') AS id
  FROM (UNPIVOT (SELECT * EXCLUDE (row_nr) FROM split_sheet) ON COLUMNS(* EXCLUDE (sheet)) INTO NAME col VALUE id)
), cols AS (SELECT DISTINCT sheet, fold, role FROM cells),
ids AS (SELECT DISTINCT sheet, fold, role, id FROM cells WHERE id IS NOT NULL AND id <> ''),
c AS (
  SELECT sheet, fold, role, count(*) AS total, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
  FROM ids JOIN lab ON lab.subject = ids.id GROUP BY ALL
)
SELECT cols.sheet, cols.fold, cols.role, coalesce(total, 0) AS total, coalesce(n0, 0) AS n0, coalesce(n1, 0) AS n1,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round(CAST(n0 AS DECIMAL(18, 6)) / total, 3) END AS share0,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round(CAST(n1 AS DECIMAL(18, 6)) / total, 3) END AS share1
FROM cols LEFT JOIN c USING (sheet, fold, role)
