-- Included scans numbered per subject and modality by session, then scan.
WITH s AS (
  SELECT DISTINCT subject, session, scan, modality FROM scan_inclusion
  WHERE lower(regexp_replace(included, '^\s+|\s+$', '', 'g')) = 'yes'
)
SELECT subject, session, scan, modality,
  CAST(row_number() OVER (PARTITION BY subject, modality ORDER BY session, scan) AS INTEGER) AS n,
  subject || '_' || printf('%02d', row_number() OVER (PARTITION BY subject, modality ORDER BY session, scan)) AS image_id
FROM s
