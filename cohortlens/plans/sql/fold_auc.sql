-- Image-level AUC and class counts per experiment and fold.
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
), b AS (SELECT * FROM flat WHERE task = 'binary' AND score IS NOT NULL AND truth IS NOT NULL),
c AS (SELECT experiment, fold, count(*) FILTER (WHERE truth = 1) AS n_pos, count(*) FILTER (WHERE truth = 0) AS n_neg FROM b GROUP BY ALL),
a AS (
  SELECT p.experiment, p.fold, avg(CASE WHEN n.score < p.score THEN 1.0 WHEN n.score = p.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM b p JOIN b n ON p.experiment = n.experiment AND p.fold = n.fold AND p.truth = 1 AND n.truth = 0 GROUP BY ALL
)
SELECT c.experiment, c.fold, n_pos, n_neg, auc FROM c LEFT JOIN a USING (experiment, fold)
