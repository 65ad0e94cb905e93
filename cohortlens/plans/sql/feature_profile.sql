-- Counts and moments of each radiomics feature per modality and version.
SELECT modality, version, family, feature, count(*) AS n_rows, count(DISTINCT image_id) AS n_images,
  count(*) FILTER (WHERE value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(value)) AS n_nan,
  avg(value) FILTER (WHERE NOT isnan(value)) AS mean, stddev_samp(value) FILTER (WHERE NOT isnan(value)) AS sd,
  min(value) FILTER (WHERE NOT isnan(value)) AS min_value, max(value) FILTER (WHERE NOT isnan(value)) AS max_value
FROM radiomics GROUP BY ALL
