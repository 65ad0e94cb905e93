-- First-pass FINAL mask per subject, preferring reviewed sessions.
WITH f AS (
  SELECT path, split_part(path, '/', 2) AS subject, split_part(path, '/', 3) AS session,
         split_part(path, '/', 4) AS stage, split_part(path, '/', 5) AS name
  FROM file_listing WHERE regexp_full_match(path, 'annotations/[^/]+/[^/]+/[^/]+/[^/]+')
), rev AS (SELECT DISTINCT subject, session FROM f WHERE stage IN ('review_correction', 'review_redo')),
c AS (
  SELECT f.subject, f.path, rev.session IS NOT NULL AS reviewed_session FROM f
  LEFT JOIN rev ON rev.subject = f.subject AND rev.session = f.session
  WHERE f.stage = 'segmentation_history' AND starts_with(f.name, 'FINAL')
)
SELECT subject, arg_min(path, [CASE WHEN reviewed_session THEN '0' ELSE '1' END, path]) AS v1_path,
  arg_min(reviewed_session, [CASE WHEN reviewed_session THEN '0' ELSE '1' END, path]) AS reviewed_session
FROM c GROUP BY subject
