-- Trapezoid area under the averaged ROC points of each experiment and method.
WITH r AS (SELECT DISTINCT ON (experiment, method, saved_at) experiment, method, roc_fpr, roc_tpr FROM perf_reports),
t AS (
  SELECT experiment, method,
    list_filter(string_split_regex(regexp_replace(regexp_replace(roc_fpr, '^\s+|\s+$', '', 'g'), '^\[|\]$', '', 'g'), '[,\s]+'), lambda z: z <> '') AS f,
    list_filter(string_split_regex(regexp_replace(regexp_replace(roc_tpr, '^\s+|\s+$', '', 'g'), '^\[|\]$', '', 'g'), '[,\s]+'), lambda z: z <> '') AS tp
  FROM r
), p AS (
  SELECT experiment, method,
    CASE WHEN len(f) > 0 AND list_bool_and(list_transform(f, lambda z: regexp_full_match(z, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
         THEN list_avg(list_transform(f, lambda z: CAST(z AS DOUBLE))) END AS fpr,
    CASE WHEN len(tp) > 0 AND list_bool_and(list_transform(tp, lambda z: regexp_full_match(z, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
         THEN list_avg(list_transform(tp, lambda z: CAST(z AS DOUBLE))) END AS tpr
  FROM t
), c AS (
  SELECT experiment, method, least(greatest(fpr, 0.0), 1.0) AS fpr, least(greatest(tpr, 0.0), 1.0) AS tpr FROM p WHERE fpr IS NOT NULL AND tpr IS NOT NULL
), s AS (
  SELECT experiment, method, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS area
  FROM c WINDOW w AS (PARTITION BY experiment, method ORDER BY fpr, tpr)
), k AS (SELECT DISTINCT experiment, method FROM perf_reports)
SELECT k.experiment, k.method, coalesce(n, 0) AS n_points, CASE WHEN n >= 2 THEN a END AS auc
FROM k LEFT JOIN (SELECT experiment, method, count(*) AS n, sum(area) AS a FROM s GROUP BY ALL) USING (experiment, method)
