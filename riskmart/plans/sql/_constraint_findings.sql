-- Shared fragment: findings of the declared key, required-column, uniqueness and length
-- rules over fam, gen and lang.
findings AS (
  SELECT 'families' AS table_name, 'pk_repeated' AS rule, 'Family_ID' AS column_name, CAST(Family_ID AS VARCHAR) AS key_value
    FROM fam WHERE Family_ID IS NOT NULL GROUP BY Family_ID HAVING count(*) > 1
  UNION ALL SELECT 'families', 'not_null', 'Family_ID', NULL FROM fam WHERE Family_ID IS NULL
  UNION ALL SELECT 'families', 'not_null', 'Family_Name', CAST(Family_ID AS VARCHAR) FROM fam WHERE Family_Name IS NULL
  UNION ALL SELECT 'families', 'unique', 'Family_Name', Family_Name FROM fam WHERE Family_Name IS NOT NULL GROUP BY Family_Name HAVING count(*) > 1
  UNION ALL SELECT 'families', 'too_long', 'Family_Name', CAST(Family_ID AS VARCHAR) FROM fam WHERE length(Family_Name) > 255
  UNION ALL SELECT 'genera', 'pk_repeated', 'Genus_ID', CAST(Genus_ID AS VARCHAR) FROM gen WHERE Genus_ID IS NOT NULL GROUP BY Genus_ID HAVING count(*) > 1
  UNION ALL SELECT 'genera', 'not_null', 'Genus_ID', NULL FROM gen WHERE Genus_ID IS NULL
  UNION ALL SELECT 'genera', 'not_null', 'Genus_Name', CAST(Genus_ID AS VARCHAR) FROM gen WHERE Genus_Name IS NULL
  UNION ALL SELECT 'genera', 'not_null', 'Family_ID', CAST(Genus_ID AS VARCHAR) FROM gen WHERE Family_ID IS NULL
  UNION ALL SELECT 'genera', 'too_long', 'Genus_Name', CAST(Genus_ID AS VARCHAR) FROM gen WHERE length(Genus_Name) > 255
  UNION ALL SELECT 'languages', 'pk_repeated', 'Language_ID', Language_ID FROM lang WHERE Language_ID IS NOT NULL GROUP BY Language_ID HAVING count(*) > 1
  UNION ALL SELECT 'languages', 'not_null', 'Language_ID', NULL FROM lang WHERE Language_ID IS NULL
  UNION ALL SELECT 'languages', 'too_long', 'Language_ID', Language_ID FROM lang WHERE length(Language_ID) > 50
  UNION ALL SELECT 'languages', 'too_long', 'Language_Name', Language_ID FROM lang WHERE length(Language_Name) > 255
  UNION ALL SELECT 'languages', 'too_long', 'Status', Language_ID FROM lang WHERE length(Status) > 255
  UNION ALL SELECT 'languages', 'too_long', 'ISO_Code', Language_ID FROM lang WHERE length(ISO_Code) > 10
  UNION ALL SELECT 'languages', 'too_long', 'Macroarea', Language_ID FROM lang WHERE length(Macroarea) > 50
  UNION ALL SELECT 'languages', 'too_long', 'Countrycodes', Language_ID FROM lang WHERE length(Countrycodes) > 250
), fk AS (
  SELECT 'genera' AS table_name, 'Family_ID' AS column_name, CAST(Genus_ID AS VARCHAR) AS key_value, CAST(Family_ID AS INTEGER) AS Missing_ID
    FROM gen WHERE Family_ID IS NOT NULL AND Family_ID NOT IN (SELECT Family_ID FROM fam WHERE Family_ID IS NOT NULL)
  UNION ALL SELECT 'languages', 'Family_ID', Language_ID, CAST(Family_ID AS INTEGER)
    FROM lang WHERE Family_ID IS NOT NULL AND Family_ID NOT IN (SELECT Family_ID FROM fam WHERE Family_ID IS NOT NULL)
  UNION ALL SELECT 'languages', 'Genus_ID', Language_ID, CAST(Genus_ID AS INTEGER)
    FROM lang WHERE Genus_ID IS NOT NULL AND Genus_ID NOT IN (SELECT Genus_ID FROM gen WHERE Genus_ID IS NOT NULL)
)
