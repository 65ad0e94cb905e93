-- Display slice per session along the image's shortest axis, over masks on the image's grid.
WITH img AS (
  SELECT subject, session, arg_min(shape, volume_id) AS shape FROM volume_headers WHERE version = 'image' AND error IS NULL GROUP BY ALL
), ax AS (SELECT subject, session, CAST(list_position(shape, list_min(shape)) - 1 AS INTEGER) AS axis FROM img),
m AS (
  SELECT h.volume_id, subject, session FROM volume_headers h JOIN img USING (subject, session, shape)
  WHERE h.version IN ('v0', 'v1', 'v2') AND h.error IS NULL
),
v AS (SELECT DISTINCT volume_id, i, j, k, value FROM mask_voxels),
s AS (
  SELECT m.subject, m.session, ax.axis, [v.i, v.j, v.k][ax.axis + 1] AS idx, sum(v.value) AS total
  FROM v JOIN m USING (volume_id) JOIN ax ON ax.subject = m.subject AND ax.session = m.session GROUP BY ALL
)
SELECT subject, session, axis, CAST(arg_max(idx, [total, -idx]) AS INTEGER) AS slice_index, CAST(max(total) AS BIGINT) AS total
FROM s GROUP BY subject, session, axis
