-- Formatted AUC, accuracy, sensitivity and specificity of the latest report per experiment and method.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment, method ORDER BY saved_at DESC) AS rn FROM perf_reports) WHERE rn = 1),
kv AS (SELECT experiment, method, unnest(map_entries(statistics)) AS e FROM r),
s AS (SELECT experiment, method, regexp_replace(e.key, '^\s+|\s+$', '', 'g') AS key, e.value AS value FROM kv),
p AS (
  SELECT *, regexp_extract(value, '^\s*(\S+?)\s*\(\s*([^,\s)]+)\s*,\s*([^,\s)]+)\s*\)\s*$', ['m', 'lo', 'hi']) AS parts,
    regexp_full_match(coalesce(value, ''), '^\s*(\S+?)\s*\(\s*([^,\s)]+)\s*,\s*([^,\s)]+)\s*\)\s*$') AS ok FROM s
), num AS (
  SELECT experiment, method, key, value,
    CASE WHEN ok AND regexp_full_match(parts.m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(parts.m AS DOUBLE) END AS m,
    CASE WHEN ok AND regexp_full_match(parts.lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(parts.lo AS DOUBLE) END AS lo,
    CASE WHEN ok AND regexp_full_match(parts.hi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(parts.hi AS DOUBLE) END AS hi
  FROM p
), cell AS (
  SELECT experiment, method, key,
    CASE WHEN m IS NULL OR lo IS NULL OR hi IS NULL THEN '-' ELSE
      printf('%.2f (%.2f, %.2f)', round(CAST(least(greatest(m, 0), 1) AS DECIMAL(38, 18)), 2), round(CAST(least(greatest(lo, 0), 1) AS DECIMAL(38, 18)), 2),
             round(CAST(least(greatest(hi, 0), 1) AS DECIMAL(38, 18)), 2)) END AS txt,
    CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN CAST(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS cases
  FROM num
)
SELECT r.experiment, r.method,
  coalesce(max(txt) FILTER (WHERE key = 'AUC 95%:'), '-') AS auc, coalesce(max(txt) FILTER (WHERE key = 'Accuracy 95%:'), '-') AS accuracy,
  coalesce(max(txt) FILTER (WHERE key = 'Sensitivity 95%:'), '-') AS sensitivity, coalesce(max(txt) FILTER (WHERE key = 'Specificity 95%:'), '-') AS specificity,
  max(cases) FILTER (WHERE key = 'Number of cases') AS n_cases
FROM r LEFT JOIN cell c ON c.experiment = r.experiment AND c.method = r.method GROUP BY r.experiment, r.method
