-- Languages with family and genus rekeys applied in change order.
WITH RECURSIVE rk AS (
  SELECT change_id, dim, old_id, new_id FROM dim_changes WHERE op = 'rekey'
), walk(dim, orig, cur, t) AS (
  SELECT DISTINCT dim, old_id, old_id, CAST(-1 AS BIGINT) FROM rk
  UNION ALL
  SELECT w.dim, w.orig, r.new_id, r.change_id FROM walk w JOIN rk r
    ON r.dim = w.dim AND r.old_id = w.cur AND r.change_id = (
      SELECT min(r2.change_id) FROM rk r2 WHERE r2.dim = w.dim AND r2.old_id = w.cur AND r2.change_id > w.t)
), final AS (
  SELECT dim, orig, arg_max(cur, t) AS final_id FROM walk GROUP BY dim, orig
)
SELECT l.Language_ID,
  CAST(CASE WHEN ff.orig IS NOT NULL THEN ff.final_id ELSE l.Family_ID END AS INTEGER) AS Family_ID,
  CAST(CASE WHEN fg.orig IS NOT NULL THEN fg.final_id ELSE l.Genus_ID END AS INTEGER) AS Genus_ID
FROM wh_languages l
LEFT JOIN final ff ON ff.dim = 'family' AND ff.orig = l.Family_ID
LEFT JOIN final fg ON fg.dim = 'genus' AND fg.orig = l.Genus_ID
