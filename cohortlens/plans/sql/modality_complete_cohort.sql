-- Subjects with an image and mask in every default modality of version v1.
WITH f AS (
  SELECT regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) AS modality,
         regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) AS version,
         regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 3) AS image_id,
         regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 4) AS file
  FROM file_listing WHERE regexp_matches(path, '^images/[^/]+/[^/]+/[^/]+/[^/]+$')
), q AS (
  SELECT modality, image_id, regexp_replace(image_id, '_[^_]*$', '') AS subject_id FROM f
  WHERE version = 'v1' AND modality IN ('T1W', 'T1W_FS_C', 'T2W_FS')
  GROUP BY modality, image_id HAVING bool_or(file = 'image.nii.gz') AND bool_or(file = 'mask.nii.gz')
), full_s AS (SELECT subject_id FROM q GROUP BY subject_id HAVING count(DISTINCT modality) = 3),
k AS (SELECT *, image_id || '_' || modality AS rk FROM q WHERE subject_id IN (SELECT subject_id FROM full_s))
SELECT subject_id, modality, image_id,
  CASE WHEN row_number() OVER (PARTITION BY rk ORDER BY image_id, modality) = 1 THEN rk
       ELSE rk || '_' || CAST(row_number() OVER (PARTITION BY rk ORDER BY image_id, modality) - 1 AS VARCHAR) END AS row_key
FROM k
