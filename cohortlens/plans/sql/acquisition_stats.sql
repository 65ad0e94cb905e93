-- Scanner statistics of included scans per modality.
WITH m AS (
WITH scans AS (
  SELECT DISTINCT subject, session, scan, modality FROM scan_inclusion
  WHERE lower(regexp_replace(included, '^\s+|\s+$', '', 'g')) = 'yes'
)
SELECT s.subject, s.session, s.scan, s.modality,
  CASE
    WHEN a.manufacturer IS NULL OR regexp_full_match(a.manufacturer, '\s*') THEN 'Unknown'
    WHEN contains(upper(a.manufacturer), 'SIEMENS') THEN 'Siemens'
    WHEN contains(upper(a.manufacturer), 'GE') THEN 'Ge'
    WHEN contains(upper(a.manufacturer), 'PHILIPS') THEN 'Philips'
    WHEN contains(upper(a.manufacturer), 'TOSHIBA') THEN 'Toshiba'
    WHEN contains(upper(a.manufacturer), 'HITACHI') THEN 'Hitachi'
    ELSE array_to_string(list_transform(string_split(regexp_replace(a.manufacturer, '^\s+|\s+$', '', 'g'), ' '),
                                        lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')
  END AS vendor,
  a.manufacturer, a.tesla, a.slice_thickness, a.repetition_time_ms, a.echo_time_ms
FROM scans s LEFT JOIN acquisition a ON a.subject = s.subject AND a.experiment = s.session AND a.scan = s.scan
), rows_per AS (SELECT modality, count(*) AS r FROM m GROUP BY modality),
cats AS (
  SELECT modality, 'tesla' AS stat, coalesce(CAST(tesla AS VARCHAR), 'unknown') AS level FROM m
  UNION ALL SELECT modality, 'vendor', vendor FROM m
)
SELECT c.modality, c.stat, c.level, count(*) AS n, round(CAST(100.0 * count(*) AS DECIMAL(18, 9)) / any_value(r.r), 1) AS pct,
  CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS variance
FROM cats c JOIN rows_per r USING (modality) GROUP BY c.modality, c.stat, c.level
UNION ALL
SELECT modality, 'slice_thickness', '', count(slice_thickness), NULL, avg(slice_thickness), var_samp(slice_thickness) FROM m GROUP BY modality
UNION ALL
SELECT modality, 'repetition_time_ms', '', count(repetition_time_ms), NULL, avg(repetition_time_ms), var_samp(repetition_time_ms) FROM m GROUP BY modality
UNION ALL
SELECT modality, 'echo_time_ms', '', count(echo_time_ms), NULL, avg(echo_time_ms), var_samp(echo_time_ms) FROM m GROUP BY modality
UNION ALL
SELECT modality, 'images', '', count(DISTINCT (subject, session, scan)), NULL, NULL, NULL FROM m GROUP BY modality
UNION ALL
SELECT modality, 'subjects', '', count(DISTINCT subject), NULL, NULL, NULL FROM m GROUP BY modality
