-- Languages with family and genus ids cleared where the family or genus was deleted.
WITH df AS (
  SELECT old_id FROM dim_changes WHERE dim = 'family' AND op = 'delete'
), dg AS (
  SELECT old_id FROM dim_changes WHERE dim = 'genus' AND op = 'delete'
  UNION SELECT Genus_ID FROM wh_genera WHERE Family_ID IN (SELECT old_id FROM df)
)
SELECT Language_ID,
  CAST(CASE WHEN Family_ID IN (SELECT old_id FROM df) THEN NULL ELSE Family_ID END AS INTEGER) AS Family_ID,
  CAST(CASE WHEN Genus_ID IN (SELECT old_id FROM dg) THEN NULL ELSE Genus_ID END AS INTEGER) AS Genus_ID
FROM wh_languages
