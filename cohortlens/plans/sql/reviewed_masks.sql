-- Reviewed mask per annotated subject: correction before redo.
WITH s AS (SELECT DISTINCT regexp_extract(path, '^annotations/([^/]+)/', 1) AS subject FROM file_listing WHERE regexp_matches(path, '^annotations/[^/]+/')),
f AS (
  SELECT path, split_part(path, '/', 2) AS subject, split_part(path, '/', 4) AS stage
  FROM file_listing WHERE regexp_full_match(path, 'annotations/[^/]+/[^/]+/(review_correction|review_redo)/FINAL[^/]*')
), b AS (SELECT subject, arg_min(path, [CASE WHEN stage = 'review_correction' THEN '0' ELSE '1' END, path]) AS v2_path,
                min(CASE WHEN stage = 'review_correction' THEN 0 ELSE 1 END) AS pr FROM f GROUP BY subject)
SELECT s.subject, b.v2_path, CASE WHEN b.pr = 0 THEN 'review' WHEN b.pr = 1 THEN 'redo' ELSE 'none' END AS review
FROM s LEFT JOIN b USING (subject)
