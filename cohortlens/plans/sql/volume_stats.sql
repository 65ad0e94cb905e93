-- Foreground size, physical volume and bounding box of each readable mask volume.
WITH v AS (SELECT DISTINCT volume_id, i, j, k, value FROM mask_voxels),
h AS (SELECT volume_id, subject, version, list_reduce(spacing, lambda a, b: a * b) AS vox FROM volume_headers
      WHERE version IN ('v0', 'v1', 'v2') AND error IS NULL),
a AS (SELECT volume_id, count(*) FILTER (WHERE value = 1) AS n_fg, count(*) FILTER (WHERE value <> 1 AND value <> 0) AS n_other,
        min(i) FILTER (WHERE value = 1) AS i0, min(j) FILTER (WHERE value = 1) AS j0, min(k) FILTER (WHERE value = 1) AS k0,
        max(i) FILTER (WHERE value = 1) AS i1, max(j) FILTER (WHERE value = 1) AS j1, max(k) FILTER (WHERE value = 1) AS k1
      FROM v GROUP BY volume_id)
SELECT h.volume_id, h.subject, h.version, coalesce(a.n_fg, 0) AS n_fg, coalesce(a.n_other, 0) AS n_other,
  coalesce(a.n_fg, 0) * h.vox AS volume_mm3,
  CASE WHEN coalesce(a.n_fg, 0) > 0 THEN [i0, j0, k0] END AS bbox_min,
  CASE WHEN coalesce(a.n_fg, 0) > 0 THEN [i1, j1, k1] END AS bbox_max
FROM h LEFT JOIN a USING (volume_id)
