-- Level counts and percents per variable, overall and within each age band.
WITH co AS (
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pat_nr ORDER BY exported_at DESC, huvos ASC NULLS FIRST, age_start ASC NULLS FIRST) AS rn
  FROM clinical_raw
), latest AS (SELECT * FROM ranked WHERE rn = 1),
ids AS (
  SELECT DISTINCT original_patientid AS pat_nr, printf('OS_%06d', trial_patientid) AS subject FROM id_lookup
),
included AS (
  SELECT DISTINCT subject FROM scan_inclusion
  WHERE lower(regexp_replace(included, '^\s+|\s+$', '', 'g')) = 'yes'
)
SELECT i.subject, l.pat_nr,
  CAST(trunc(CASE WHEN regexp_full_match(replace(regexp_replace(age_start, '^\s+|\s+$', '', 'g'), ',', '.'),
                                         '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(replace(regexp_replace(age_start, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS age,
  CASE WHEN geslacht IS NULL OR regexp_full_match(geslacht, '\s*') THEN 'unknown' ELSE regexp_replace(geslacht, '^\s+|\s+$', '', 'g') END AS sex,
  CASE WHEN pres_sympt IS NULL OR regexp_full_match(pres_sympt, '\s*') THEN 'unknown' ELSE regexp_replace(pres_sympt, '^\s+|\s+$', '', 'g') END AS pres_sympt,
  CASE WHEN location_extremity_no_extremity IS NULL OR regexp_full_match(location_extremity_no_extremity, '\s*') THEN 'unknown' ELSE regexp_replace(location_extremity_no_extremity, '^\s+|\s+$', '', 'g') END AS location,
  CASE WHEN loc_prim_code IS NULL OR regexp_full_match(loc_prim_code, '\s*') THEN 'unknown' ELSE regexp_replace(loc_prim_code, '^\s+|\s+$', '', 'g') END AS site,
  CASE WHEN diagnosis_high IS NULL OR regexp_full_match(diagnosis_high, '\s*') THEN 'unknown' ELSE regexp_replace(diagnosis_high, '^\s+|\s+$', '', 'g') END AS diagnosis,
  CASE WHEN distant_meta_pres IS NULL OR regexp_full_match(distant_meta_pres, '\s*') THEN 'unknown' ELSE regexp_replace(distant_meta_pres, '^\s+|\s+$', '', 'g') END AS metastasis,
  CASE WHEN size_primary_tumor IS NULL OR regexp_full_match(size_primary_tumor, '\s*') THEN 'unknown' ELSE regexp_replace(size_primary_tumor, '^\s+|\s+$', '', 'g') END AS tumor_size,
  CASE WHEN ctx_pre_op_new IS NULL OR regexp_full_match(ctx_pre_op_new, '\s*') THEN 'unknown' ELSE regexp_replace(ctx_pre_op_new, '^\s+|\s+$', '', 'g') END AS chemo,
  CASE WHEN contains(huvos, 'Good') THEN 'good' WHEN contains(lower(huvos), 'poor') THEN 'poor' END AS response
FROM latest l JOIN ids i ON i.pat_nr = l.pat_nr
WHERE i.subject IN (SELECT subject FROM included)
), b AS (
  SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 16 THEN 'Children' WHEN age < 40 THEN 'AYA' ELSE 'Older Adults' END AS band,
         coalesce(response, 'unknown') AS resp FROM co
), long AS (
  SELECT band, 'sex' AS variable, sex AS level FROM b UNION ALL SELECT band, 'pres_sympt', pres_sympt FROM b
  UNION ALL SELECT band, 'location', location FROM b UNION ALL SELECT band, 'site', site FROM b
  UNION ALL SELECT band, 'diagnosis', diagnosis FROM b UNION ALL SELECT band, 'metastasis', metastasis FROM b
  UNION ALL SELECT band, 'tumor_size', tumor_size FROM b UNION ALL SELECT band, 'chemo', chemo FROM b
  UNION ALL SELECT band, 'response', resp FROM b
), bands AS (SELECT DISTINCT band FROM long UNION SELECT 'All'),
levels AS (SELECT DISTINCT variable, level FROM long),
counts AS (
  SELECT variable, level, band, count(*) AS n FROM long GROUP BY ALL
  UNION ALL SELECT variable, level, 'All', count(*) FROM long GROUP BY ALL
), grid AS (SELECT l.variable, l.level, b.band, coalesce(c.n, 0) AS n FROM levels l, bands b LEFT JOIN counts c ON c.variable = l.variable AND c.level = l.level AND c.band = b.band)
SELECT variable, level, band, n,
  CASE WHEN sum(n) OVER (PARTITION BY variable, band) = 0 THEN 0.0
       ELSE round(CAST(100.0 * n AS DECIMAL(18, 9)) / sum(n) OVER (PARTITION BY variable, band), 1) END AS pct
FROM grid
