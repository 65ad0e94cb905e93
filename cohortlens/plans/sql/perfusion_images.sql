-- All images of listed subjects with clinical features and perfusion label.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pat_nr ORDER BY exported_at DESC, huvos ASC NULLS FIRST, age_start ASC NULLS FIRST) AS rn
  FROM clinical_raw
), latest AS (SELECT * FROM ranked WHERE rn = 1),
ids AS (SELECT DISTINCT original_patientid AS pat_nr, printf('OS_%06d', trial_patientid) AS subject FROM id_lookup),
rec AS (
  SELECT i.subject, l.*,
    CAST(trunc(CASE WHEN regexp_full_match(replace(regexp_replace(age_start, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN CAST(replace(regexp_replace(age_start, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS age
  FROM latest l JOIN ids i USING (pat_nr)
), pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY pat_nr) AS r2 FROM rec) WHERE r2 = 1),
img AS (
  SELECT DISTINCT split_part(path, '/', 2) AS modality, split_part(path, '/', 3) AS version, split_part(path, '/', 4) AS image_id,
    regexp_replace(split_part(path, '/', 4), '_[^_]*$', '') AS subject_id
  FROM file_listing WHERE regexp_full_match(path, 'images/(T1W|T1W_FS_C|T2W_FS)/(v0|v1|v9)/[^/]+/image\.nii\.gz')
), listed AS (
  SELECT subject, trim(perfusion_label) AS label FROM perfusion_labels QUALIFY row_number() OVER (PARTITION BY subject ORDER BY row_nr) = 1
)
SELECT modality, version, image_id, subject_id, p.age,
  CASE WHEN p.geslacht IS NULL OR regexp_full_match(p.geslacht, '\s*') THEN NULL ELSE regexp_replace(p.geslacht, '^\s+|\s+$', '', 'g') END AS sex,
  CASE WHEN p.pres_sympt IS NULL OR regexp_full_match(p.pres_sympt, '\s*') THEN NULL ELSE regexp_replace(p.pres_sympt, '^\s+|\s+$', '', 'g') END AS pres_sympt,
  CASE WHEN p.location_extremity_no_extremity IS NULL OR regexp_full_match(p.location_extremity_no_extremity, '\s*') THEN NULL ELSE regexp_replace(p.location_extremity_no_extremity, '^\s+|\s+$', '', 'g') END AS location,
  CASE WHEN p.diagnosis_high IS NULL OR regexp_full_match(p.diagnosis_high, '\s*') THEN NULL ELSE regexp_replace(p.diagnosis_high, '^\s+|\s+$', '', 'g') END AS diagnosis,
  CASE WHEN p.distant_meta_pres IS NULL OR regexp_full_match(p.distant_meta_pres, '\s*') THEN NULL ELSE regexp_replace(p.distant_meta_pres, '^\s+|\s+$', '', 'g') END AS metastasis,
  CASE WHEN p.size_primary_tumor IS NULL OR regexp_full_match(p.size_primary_tumor, '\s*') THEN NULL ELSE regexp_replace(p.size_primary_tumor, '^\s+|\s+$', '', 'g') END AS tumor_size,
  CAST(CASE WHEN l.label IN ('0', '1') THEN l.label END AS INTEGER) AS perfusion_label
FROM img JOIN listed l ON l.subject = img.subject_id LEFT JOIN pick p ON p.subject = img.subject_id
