-- One row per action of the latest save of each edit log.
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
