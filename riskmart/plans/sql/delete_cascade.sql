-- Genera surviving the deletion of families.
SELECT * FROM wh_genera
WHERE Family_ID IS NULL OR Family_ID NOT IN (SELECT old_id FROM dim_changes WHERE dim = 'family' AND op = 'delete')
