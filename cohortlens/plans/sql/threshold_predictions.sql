-- Hard predictions at 0.5, falling back to saved predictions in folds without scores.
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
), b AS (SELECT * FROM flat WHERE task = 'binary'),
f AS (SELECT experiment, fold, count(score) > 0 AS has_score FROM b GROUP BY ALL)
SELECT b.experiment, b.fold, b.pos, b.image_id, b.score,
  CAST(CASE WHEN NOT f.has_score THEN b.prediction WHEN b.score IS NULL THEN NULL WHEN b.score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM b JOIN f USING (experiment, fold)
