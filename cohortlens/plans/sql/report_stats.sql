-- Interval statistics of every saved report with its case counts.
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment, method, saved_at) AS rn FROM perf_reports) WHERE rn = 1
), s AS (
  SELECT experiment, method, saved_at, cardinality(always_right) AS n_always_right, cardinality(always_wrong) AS n_always_wrong,
    unnest(map_entries(statistics)) AS kv FROM r
), k AS (
  SELECT *, regexp_replace(kv.key, '^\s+|\s+$', '', 'g') AS key, kv.value AS value FROM s
), p AS (
  SELECT *, regexp_extract(value, '^\s*(\S+?)\s*\(\s*([^,\s)]+)\s*,\s*([^,\s)]+)\s*\)\s*$', ['m', 'lo', 'hi']) AS parts,
    regexp_full_match(value, '^\s*(\S+?)\s*\(\s*([^,\s)]+)\s*,\s*([^,\s)]+)\s*\)\s*$') AS ok
  FROM k WHERE ends_with(key, '95%:') AND value IS NOT NULL
)
SELECT experiment, method, saved_at, regexp_replace(regexp_replace(key, '\s*95%:$', ''), '^\s+|\s+$', '', 'g') AS metric,
  CASE WHEN ok AND regexp_full_match(parts.m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(parts.m AS DOUBLE) END AS mean,
  CASE WHEN ok AND regexp_full_match(parts.lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(parts.lo AS DOUBLE) END AS lo,
  CASE WHEN ok AND regexp_full_match(parts.hi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(parts.hi AS DOUBLE) END AS hi,
  n_always_right, n_always_wrong
FROM p
