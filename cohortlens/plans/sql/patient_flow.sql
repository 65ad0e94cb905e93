-- Patients left after each selection step, per modality.
WITH latest AS (
  SELECT pat_nr, huvos FROM clinical_raw
  QUALIFY row_number() OVER (PARTITION BY pat_nr ORDER BY exported_at DESC, huvos ASC NULLS FIRST, age_start ASC NULLS FIRST) = 1
), modalities AS (SELECT unnest(['T1W', 'T1W_FS_C', 'T2W_FS']) AS modality),
files AS (
  SELECT split_part(path, '/', 2) AS modality, split_part(path, '/', 4) AS image_id, split_part(path, '/', 5) AS file
  FROM file_listing WHERE regexp_full_match(path, 'images/[^/]+/v1/[^/]+/(image|mask)\.nii\.gz')
), images AS (
  SELECT modality, regexp_replace(image_id, '_[^_]*$', '') AS subject, bool_or(file = 'mask.nii.gz') AS has_mask
  FROM files GROUP BY modality, image_id HAVING bool_or(file = 'image.nii.gz')
), flow AS (
  SELECT m.modality, l.pat_nr, i.original_patientid IS NOT NULL AS p2,
    EXISTS (FROM scan_inclusion s WHERE s.subject = printf('OS_%06d', i.trial_patientid) AND s.modality = m.modality) AS p3,
    EXISTS (FROM scan_inclusion s WHERE s.subject = printf('OS_%06d', i.trial_patientid) AND s.modality = m.modality AND lower(trim(s.included)) = 'yes') AS p4,
    EXISTS (FROM images g WHERE g.subject = printf('OS_%06d', i.trial_patientid) AND g.modality = m.modality) AS p5,
    EXISTS (FROM images g WHERE g.subject = printf('OS_%06d', i.trial_patientid) AND g.modality = m.modality AND g.has_mask) AS p6,
    (contains(coalesce(l.huvos, ''), 'Good') OR contains(lower(coalesce(l.huvos, '')), 'poor')) AS p7
  FROM modalities m CROSS JOIN latest l LEFT JOIN id_lookup i ON i.original_patientid = l.pat_nr
), counts AS (
  SELECT modality, unnest([
    {'step': 1, 'name': 'exported', 'n': count(DISTINCT pat_nr)},
    {'step': 2, 'name': 'mapped', 'n': count(DISTINCT pat_nr) FILTER (p2)},
    {'step': 3, 'name': 'scanned', 'n': count(DISTINCT pat_nr) FILTER (p2 AND p3)},
    {'step': 4, 'name': 'included', 'n': count(DISTINCT pat_nr) FILTER (p2 AND p3 AND p4)},
    {'step': 5, 'name': 'imaged', 'n': count(DISTINCT pat_nr) FILTER (p2 AND p3 AND p4 AND p5)},
    {'step': 6, 'name': 'masked', 'n': count(DISTINCT pat_nr) FILTER (p2 AND p3 AND p4 AND p5 AND p6)},
    {'step': 7, 'name': 'labelled', 'n': count(DISTINCT pat_nr) FILTER (p2 AND p3 AND p4 AND p5 AND p6 AND p7)}
  ], recursive := true)
  FROM flow GROUP BY modality
)
SELECT modality, step, name, n AS n_patients, coalesce(lag(n) OVER (PARTITION BY modality ORDER BY step) - n, 0) AS n_lost FROM counts
