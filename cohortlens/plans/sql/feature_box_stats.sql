-- Box-plot numbers of each radiomics feature per modality and version.
WITH v AS (SELECT modality, version, feature, value FROM radiomics WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT modality, version, feature, count(*) AS n, avg(value) AS mean,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY ALL),
w AS (SELECT v.modality, v.version, v.feature,
        min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
        count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
      FROM v JOIN q USING (modality, version, feature) GROUP BY ALL)
SELECT modality, version, feature, n, mean, q1, median, q3, lower_whisker, upper_whisker, n_outliers
FROM q JOIN w USING (modality, version, feature)
