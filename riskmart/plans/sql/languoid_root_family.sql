-- Each catalogue line followed up its parent links to the top of its tree.
WITH RECURSIVE rows AS (
  SELECT line_no, pk, CASE WHEN father_pk IS NULL OR father_pk IN ('', 'NULL', 'NaN') THEN NULL ELSE father_pk END AS up,
    row_number() OVER (PARTITION BY pk ORDER BY line_no) = 1 AS canonical
  FROM languoids
), nodes AS (
  SELECT pk AS node, up FROM rows WHERE canonical
), walk(line_no, cur, up, depth, visited, cyc) AS (
  SELECT line_no, pk, up, 0, CASE WHEN canonical THEN [pk] ELSE [] END, false FROM rows
  UNION ALL
  SELECT w.line_no, n.node, n.up, w.depth + 1, list_append(w.visited, n.node), list_contains(w.visited, n.node)
  FROM walk w JOIN nodes n ON n.node = w.up
  WHERE NOT w.cyc
), last AS (
  SELECT line_no, cur, up, depth, cyc FROM walk
  QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY depth DESC) = 1
)
SELECT r.line_no, r.pk,
  CASE WHEN l.cyc THEN NULL ELSE l.cur END AS Root_pk,
  CAST(CASE WHEN l.cyc THEN NULL ELSE l.depth END AS INTEGER) AS Depth,
  CASE WHEN l.cyc THEN false ELSE l.up IS NOT NULL END AS Dangling
FROM rows r JOIN last l ON r.line_no = l.line_no
