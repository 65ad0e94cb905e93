-- How often each image was tested, right and wrong, per experiment.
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
), b AS (
  SELECT *, CASE WHEN score IS NOT NULL THEN CAST(score >= 0.5 AS DOUBLE) ELSE CAST(prediction AS DOUBLE) END AS predicted
  FROM flat WHERE task = 'binary' AND truth IS NOT NULL
)
SELECT experiment, image_id, count(*) AS n_tested,
  count(*) FILTER (WHERE predicted = truth) AS n_right,
  count(*) - count(*) FILTER (WHERE predicted = truth) AS n_wrong,
  count(*) FILTER (WHERE predicted = truth) / count(*) AS share_right,
  count(*) = count(*) FILTER (WHERE predicted = truth) AS always_right,
  count(*) FILTER (WHERE predicted = truth) = 0 AS always_wrong
FROM b GROUP BY experiment, image_id
