-- Edit logs per annotated subject with the none / many / ok flag.
WITH files AS (
  SELECT split_part(path, '/', 2) AS subject, split_part(path, '/', 3) AS session, split_part(path, '/', 4) AS stage
  FROM file_listing WHERE starts_with(path, 'annotations/')
), subjects AS (SELECT DISTINCT regexp_extract(path, '^annotations/([^/]+)/', 1) AS subject FROM file_listing WHERE regexp_matches(path, '^annotations/[^/]+/')),
rev AS (SELECT DISTINCT subject, session FROM files WHERE stage IN ('review_correction', 'review_redo')),
logs AS (SELECT DISTINCT subject, session, log_path FROM edit_logs),
per AS (
  SELECT l.subject, count(DISTINCT l.log_path) AS n_logs,
    count(DISTINCT CASE WHEN r.session IS NOT NULL THEN l.log_path END) AS n_reviewed_logs,
    count(DISTINCT l.session) AS sessions
  FROM logs l LEFT JOIN rev r ON r.subject = l.subject AND r.session = l.session GROUP BY l.subject
)
SELECT s.subject, coalesce(p.n_logs, 0) AS n_logs, coalesce(p.n_reviewed_logs, 0) AS n_reviewed_logs,
  CASE WHEN coalesce(p.n_logs, 0) = 0 THEN 'none'
       WHEN (CASE WHEN p.sessions > 1 AND s.subject IN (SELECT subject FROM rev) THEN p.n_reviewed_logs ELSE p.n_logs END) > 1 THEN 'many'
       ELSE 'ok' END AS flag
FROM subjects s LEFT JOIN per p USING (subject)
