-- One pooled score per experiment, method and subject.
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
