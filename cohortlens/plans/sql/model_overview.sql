-- Overview of the T1W v1 model table: rows, subjects, images per subject, classes.
WITH m AS (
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
  SELECT DISTINCT regexp_extract(path, '^images/T1W/v1/([^/]+)/image\.nii\.gz$', 1) AS image_id FROM file_listing
  WHERE regexp_full_match(path, 'images/T1W/v1/[^/]+/image\.nii\.gz')
)
SELECT img.image_id, regexp_replace(img.image_id, '_[^_]*$', '') AS subject_id, p.age,
  CASE WHEN p.geslacht IS NULL OR regexp_full_match(p.geslacht, '\s*') THEN NULL ELSE regexp_replace(p.geslacht, '^\s+|\s+$', '', 'g') END AS sex,
  CASE WHEN p.pres_sympt IS NULL OR regexp_full_match(p.pres_sympt, '\s*') THEN NULL ELSE regexp_replace(p.pres_sympt, '^\s+|\s+$', '', 'g') END AS pres_sympt,
  CASE WHEN p.location_extremity_no_extremity IS NULL OR regexp_full_match(p.location_extremity_no_extremity, '\s*') THEN NULL ELSE regexp_replace(p.location_extremity_no_extremity, '^\s+|\s+$', '', 'g') END AS location,
  CASE WHEN p.diagnosis_high IS NULL OR regexp_full_match(p.diagnosis_high, '\s*') THEN NULL ELSE regexp_replace(p.diagnosis_high, '^\s+|\s+$', '', 'g') END AS diagnosis,
  CASE WHEN p.distant_meta_pres IS NULL OR regexp_full_match(p.distant_meta_pres, '\s*') THEN NULL ELSE regexp_replace(p.distant_meta_pres, '^\s+|\s+$', '', 'g') END AS metastasis,
  CASE WHEN p.size_primary_tumor IS NULL OR regexp_full_match(p.size_primary_tumor, '\s*') THEN NULL ELSE regexp_replace(p.size_primary_tumor, '^\s+|\s+$', '', 'g') END AS tumor_size,
  CAST(CASE WHEN contains(p.huvos, 'Good') THEN 0 WHEN contains(lower(p.huvos), 'poor') THEN 1 END AS INTEGER) AS label
FROM img LEFT JOIN pick p ON p.subject = regexp_replace(img.image_id, '_[^_]*$', '')
), per AS (SELECT subject_id, count(*) AS k FROM m GROUP BY subject_id)
SELECT (SELECT count(*) FROM m) AS n_rows, (SELECT count(DISTINCT subject_id) FROM m) AS n_subjects,
  (SELECT min(k) FROM per) AS min_per_subject, (SELECT quantile_disc(k, 0.5) FROM per) AS median_per_subject,
  (SELECT max(k) FROM per) AS max_per_subject,
  (SELECT count(*) FROM m WHERE label = 0) AS n_label0, (SELECT count(*) FROM m WHERE label = 1) AS n_label1,
  (SELECT count(*) FROM m WHERE label IS NULL) AS n_unlabelled,
  (SELECT CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 1) / count(label) END FROM m) AS positive_rate
