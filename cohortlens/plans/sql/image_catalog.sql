-- Image folders holding image.nii.gz, with the mask path when present.
WITH f AS (
  SELECT path,
    regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) AS modality,
    regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) AS version,
    regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 3) AS image_id,
    regexp_extract(path, '^images/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 4) AS file
  FROM file_listing WHERE regexp_matches(path, '^images/[^/]+/[^/]+/[^/]+/[^/]+$')
)
SELECT modality, version, image_id, regexp_replace(image_id, '_[^_]*$', '') AS subject_id,
  max(CASE WHEN file = 'image.nii.gz' THEN path END) AS image_path,
  max(CASE WHEN file = 'mask.nii.gz' THEN path END) AS mask_path
FROM f GROUP BY modality, version, image_id
HAVING max(CASE WHEN file = 'image.nii.gz' THEN path END) IS NOT NULL
