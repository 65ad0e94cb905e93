-- Eight metrics per experiment and pooling method over pooled subjects.
WITH pooled AS (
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
p AS (
  SELECT experiment, subject_id, count(*) AS n_scores,
    avg(score) AS average,
    CASE WHEN 2 * count(*) FILTER (WHERE score >= 0.5) >= count(*)
         THEN avg(score) FILTER (WHERE score >= 0.5) ELSE avg(score) FILTER (WHERE score < 0.5) END AS majority,
    arg_min(score, [-abs(score - 0.5), fold, pos]) AS max_prob,
    arg_max(truth, [fold, pos]) AS truth
  FROM b GROUP BY experiment, subject_id
)
SELECT experiment, 'average' AS method, subject_id, average AS score, truth, n_scores FROM p
UNION ALL SELECT experiment, 'majority', subject_id, majority, truth, n_scores FROM p
UNION ALL SELECT experiment, 'max_prob', subject_id, max_prob, truth, n_scores FROM p
), c AS (
  SELECT experiment, method, count(*) AS n_subjects,
    count(*) FILTER (WHERE truth = 1 AND score >= 0.5) AS tp, count(*) FILTER (WHERE truth <> 1 AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE truth <> 1 AND score < 0.5) AS tn, count(*) FILTER (WHERE truth = 1 AND score < 0.5) AS fn
  FROM pooled GROUP BY experiment, method
), a AS (
  SELECT p.experiment, p.method, avg(CASE WHEN n.score < p.score THEN 1.0 WHEN n.score = p.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM pooled p JOIN pooled n ON p.experiment = n.experiment AND p.method = n.method AND p.truth = 1 AND n.truth = 0
  GROUP BY p.experiment, p.method
)
SELECT c.experiment, c.method, n_subjects, a.auc,
  CASE WHEN tp + tn + fp + fn = 0 THEN 0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS sensitivity,
  CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS specificity,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS npv,
  ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END) + (CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END)) / 2 AS balanced_accuracy
FROM c LEFT JOIN a ON a.experiment = c.experiment AND a.method = c.method
