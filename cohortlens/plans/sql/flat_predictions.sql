-- Saved fold arrays flattened to one row per position of each distinct save.
WITH d AS (
  SELECT DISTINCT experiment, task, fold, pids, y_truths, y_scores, y_predictions, y_class_scores, saved_at FROM fold_results
), e AS (
  SELECT *, unnest(range(0, greatest(len(pids), len(y_truths), len(y_scores), len(y_predictions)))) AS p FROM d
)
SELECT experiment, task, fold, CAST(p AS INTEGER) AS pos, pids[p + 1] AS image_id,
  regexp_replace(pids[p + 1], '_[^_]*$', '') AS subject_id, y_truths[p + 1] AS truth,
  CASE WHEN isnan(y_scores[p + 1]) THEN NULL ELSE y_scores[p + 1] END AS score, y_predictions[p + 1] AS prediction
FROM e
