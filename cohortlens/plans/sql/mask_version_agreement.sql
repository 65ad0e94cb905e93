-- Agreement of radiomics features between mask versions: sums of squares of a two-way layout.
WITH v AS (
  SELECT modality, family, feature, image_id, version, avg(value) AS x FROM radiomics
  WHERE family <> 'clinical' AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), p AS (
  SELECT a.modality, a.family, a.feature, a.version AS version_a, b.version AS version_b, a.x AS a, b.x AS b
  FROM v a JOIN v b USING (modality, family, feature, image_id) WHERE a.version < b.version
), m AS (SELECT *, avg(a) OVER w AS ma, avg(b) OVER w AS mb FROM p WINDOW w AS (PARTITION BY modality, family, feature, version_a, version_b)),
s AS (
  SELECT modality, family, feature, version_a, version_b, count(*) AS n, avg(b - a) AS mean_diff,
    sum(2 * ((a + b) / 2 - (ma + mb) / 2) ** 2) / nullif(count(*) - 1, 0) AS r,
    sum((ma - (ma + mb) / 2) ** 2 + (mb - (ma + mb) / 2) ** 2) AS c,
    sum((a - (a + b) / 2 - ma + (ma + mb) / 2) ** 2 + (b - (a + b) / 2 - mb + (ma + mb) / 2) ** 2) / nullif(count(*) - 1, 0) AS e
  FROM m GROUP BY ALL
)
SELECT modality, family, feature, version_a, version_b, n, mean_diff, (r - e) / nullif(r + e + 2 * (c - e) / n, 0) AS icc FROM s
