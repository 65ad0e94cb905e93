-- Candidate-versus-truth mask pairs per annotated subject.
WITH v0s AS (
WITH h AS (
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_path ORDER BY saved_at DESC) AS rn FROM edit_logs) WHERE rn = 1
), e AS (
  SELECT subject, session, log_path, unnest(range(0, len(entries))) AS seq, entries FROM l
), r AS (
  SELECT subject, session, log_path, CAST(seq AS INTEGER) AS seq, lower(entries[seq + 1].action) AS action,
    entries[seq + 1].filename AS filename, entries[seq + 1].is_final AS is_final,
    regexp_replace(log_path, '/[^/]*$', '') || '/' || entries[seq + 1].filename AS file_path
  FROM e
)
SELECT subject, session, log_path, seq, action, filename, is_final,
  CASE WHEN filename IS NULL THEN NULL ELSE file_path IN (SELECT path FROM file_listing) END AS file_exists
FROM r
), ff AS (
  SELECT log_path, min(seq) FILTER (WHERE action = 'final' OR coalesce(is_final, false)) AS first_final FROM h GROUP BY log_path
), c AS (
  SELECT h.* FROM h JOIN ff USING (log_path)
  WHERE ff.first_final IS NOT NULL AND h.seq < ff.first_final AND h.action = 'prompt' AND coalesce(h.file_exists, false)
)
SELECT subject, session, arg_max(regexp_replace(log_path, '/[^/]*$', '') || '/' || filename, seq) AS v0_path
FROM c GROUP BY subject, session
), v0 AS (SELECT subject, arg_max(v0_path, session) AS v0_path FROM v0s GROUP BY subject),
v1 AS (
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
), v2 AS (
WITH s AS (SELECT DISTINCT regexp_extract(path, '^annotations/([^/]+)/', 1) AS subject FROM file_listing WHERE regexp_matches(path, '^annotations/[^/]+/')),
f AS (
  SELECT path, split_part(path, '/', 2) AS subject, split_part(path, '/', 4) AS stage
  FROM file_listing WHERE regexp_full_match(path, 'annotations/[^/]+/[^/]+/(review_correction|review_redo)/FINAL[^/]*')
), b AS (SELECT subject, arg_min(path, [CASE WHEN stage = 'review_correction' THEN '0' ELSE '1' END, path]) AS v2_path,
                min(CASE WHEN stage = 'review_correction' THEN 0 ELSE 1 END) AS pr FROM f GROUP BY subject)
SELECT s.subject, b.v2_path, CASE WHEN b.pr = 0 THEN 'review' WHEN b.pr = 1 THEN 'redo' ELSE 'none' END AS review
FROM s LEFT JOIN b USING (subject)
), b AS (
  SELECT v1.subject, v1.v1_path, v2.v2_path, coalesce(v2.review, 'none') AS review, v0.v0_path
  FROM v1 LEFT JOIN v2 USING (subject) LEFT JOIN v0 USING (subject)
), p AS (
  SELECT subject, 'v1_vs_v2' AS task, v1_path AS candidate_path, coalesce(v2_path, v1_path) AS truth_path, review FROM b
  UNION ALL
  SELECT subject, 'v0_vs_v2', v0_path, coalesce(v2_path, v1_path), review FROM b WHERE v0_path IS NOT NULL
)
SELECT subject, split_part(candidate_path, '/', 3) AS session, task, candidate_path, truth_path, review FROM p
