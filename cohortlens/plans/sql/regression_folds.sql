-- R squared, MSE, ICC(2,1), Pearson and Spearman per regression fold.
WITH flat AS (
WITH d AS (
  SELECT DISTINCT experiment, task, fold, pids, y_truths, y_scores, y_predictions, y_class_scores, saved_at FROM fold_results
), e AS (
  SELECT *, unnest(range(0, greatest(len(pids), len(y_truths), len(y_scores), len(y_predictions)))) AS p FROM d
)
SELECT experiment, task, fold, CAST(p AS INTEGER) AS pos, pids[p + 1] AS image_id,
  regexp_replace(pids[p + 1], '_[^_]*$', '') AS subject_id, y_truths[p + 1] AS truth,
  CASE WHEN isnan(y_scores[p + 1]) THEN NULL ELSE y_scores[p + 1] END AS score, y_predictions[p + 1] AS prediction
FROM e
), r AS (SELECT experiment, fold, truth AS x, score AS y FROM flat WHERE task = 'regression' AND truth IS NOT NULL AND score IS NOT NULL),
rk AS (
  SELECT *, rank() OVER (PARTITION BY experiment, fold ORDER BY x) + (count(*) OVER (PARTITION BY experiment, fold, x) - 1) / 2.0 AS rx,
            rank() OVER (PARTITION BY experiment, fold ORDER BY y) + (count(*) OVER (PARTITION BY experiment, fold, y) - 1) / 2.0 AS ry
  FROM r
), m AS (
  SELECT experiment, fold, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
    avg((x - y) * (x - y)) AS mse, corr(x, y) AS pearson, corr(rx, ry) AS spearman
  FROM rk GROUP BY ALL HAVING count(*) >= 2
), a AS (
  SELECT *, (mx + my) / 2 AS g,
    2 * n * (vx + vy + 2 * cxy) / 4 AS ss_r,
    n * ((mx - (mx + my) / 2) ^ 2 + (my - (mx + my) / 2) ^ 2) AS ss_c,
    n * (vx + vy) + n * ((mx - (mx + my) / 2) ^ 2 + (my - (mx + my) / 2) ^ 2) AS ss_t
  FROM m
)
SELECT experiment, fold, n, CASE WHEN vx * n <> 0 THEN 1 - mse * n / (vx * n) END AS r2, mse,
  ((ss_r / (n - 1)) - ((ss_t - ss_r - ss_c) / (n - 1))) /
  ((ss_r / (n - 1)) + ((ss_t - ss_r - ss_c) / (n - 1)) + 2 * (ss_c - (ss_t - ss_r - ss_c) / (n - 1)) / n) AS icc,
  CASE WHEN isnan(pearson) THEN NULL ELSE pearson END AS pearson, CASE WHEN isnan(spearman) THEN NULL ELSE spearman END AS spearman
FROM a
