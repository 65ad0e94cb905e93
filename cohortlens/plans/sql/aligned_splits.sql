-- Long image-level splits of T1W v1: listed subjects expanded to their images.
WITH cells AS (
  SELECT sheet, row_nr, CAST(regexp_extract(col, '_(\d+)$', 1) AS INTEGER) AS fold, regexp_extract(col, '^(train|test)', 1) AS role,
         regexp_replace(id, '^\s+|\s+$', '', 'g') AS id
  FROM (UNPIVOT split_sheet ON COLUMNS(* EXCLUDE (sheet, row_nr)) INTO NAME col VALUE id)
), first_rows AS (
  SELECT sheet, fold, role, id AS subject_id, min(row_nr) AS first_row FROM cells WHERE id IS NOT NULL AND id <> '' GROUP BY ALL
), img AS (
  SELECT DISTINCT regexp_extract(path, '^images/T1W/v1/([^/]+)/image\.nii\.gz$', 1) AS image_id FROM file_listing
  WHERE regexp_full_match(path, 'images/T1W/v1/[^/]+/image\.nii\.gz')
), e AS (SELECT f.*, i.image_id FROM first_rows f JOIN img i ON regexp_replace(i.image_id, '_[^_]*$', '') = f.subject_id)
SELECT sheet, fold, role, CAST(row_number() OVER (PARTITION BY sheet, fold, role ORDER BY first_row, image_id) - 1 AS INTEGER) AS pos,
  subject_id, image_id
FROM e
