-- Every fold trains on all ids of its sheet and keeps its own test ids.
WITH cells AS (
  SELECT sheet, CAST(regexp_extract(col, '_(\d+)$', 1) AS INTEGER) AS fold, regexp_extract(col, '^(train|test)', 1) AS role,
         regexp_replace(id, '^\s+|\s+$', '', 'g') AS id
  FROM (UNPIVOT (SELECT * EXCLUDE (row_nr) FROM split_sheet) ON COLUMNS(* EXCLUDE (sheet)) INTO NAME col VALUE id)
), ids AS (SELECT * FROM cells WHERE id IS NOT NULL AND id <> '')
SELECT DISTINCT sheet, CAST(f AS INTEGER) AS fold, 'train' AS role, id FROM (SELECT DISTINCT sheet, id FROM ids), range(0, 20) t(f)
UNION ALL
SELECT DISTINCT sheet, fold, role, id FROM ids WHERE role = 'test'
