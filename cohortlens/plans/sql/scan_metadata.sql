-- Included scans left-joined to scanner settings with a normalised vendor.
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
