-- Subjects expected (an included scan) or present in the catalog, on one side only.
WITH cat AS (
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
), expected AS (
  SELECT DISTINCT subject FROM scan_inclusion WHERE lower(regexp_replace(included, '^\s+|\s+$', '', 'g')) = 'yes'
), present AS (SELECT DISTINCT modality, version, subject_id AS subject FROM cat),
pairs AS (SELECT DISTINCT modality, version FROM cat)
SELECT p.modality, p.version, e.subject, 'expected_only' AS side FROM pairs p, expected e
WHERE NOT EXISTS (SELECT 1 FROM present x WHERE x.modality = p.modality AND x.version = p.version AND x.subject = e.subject)
UNION ALL
SELECT modality, version, subject, 'present_only' FROM present WHERE subject NOT IN (SELECT subject FROM expected)
