-- Unrounded age and age band of every raw export row.
WITH a AS (
  SELECT pat_nr, exported_at,
    CASE WHEN regexp_full_match(replace(regexp_replace(age_start, '^\s+|\s+$', '', 'g'), ',', '.'),
                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(replace(regexp_replace(age_start, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS age
  FROM clinical_raw
)
SELECT pat_nr, exported_at, age,
  CASE WHEN age IS NULL THEN NULL WHEN age < 16 THEN 'Children' WHEN age < 40 THEN 'AYA' ELSE 'Older Adults' END AS band
FROM a
