-- Catalog images of AYA cohort subjects, with a mask flag.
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
), sel AS (SELECT DISTINCT subject FROM co WHERE age >= 16 AND age < 40),
f AS (
  SELECT regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) AS modality,
         regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) AS version,
         regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 3) AS image_id,
         regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 4) AS file
  FROM file_listing WHERE regexp_matches(path, '^images/[^/]+/[^/]+/[^/]+/[^/]+$')
), g AS (
  SELECT modality, version, image_id, bool_or(file = 'image.nii.gz') AS has_image, bool_or(file = 'mask.nii.gz') AS has_mask FROM f GROUP BY ALL
)
SELECT modality, version, image_id, regexp_replace(image_id, '_[^_]*$', '') AS subject_id, has_mask FROM g
WHERE has_image AND regexp_replace(image_id, '_[^_]*$', '') IN (SELECT subject FROM sel)
