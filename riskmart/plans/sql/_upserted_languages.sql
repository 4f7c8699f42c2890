-- Shared fragment: wh_languages with the change log applied as upserts and deletes.
latest AS (
  SELECT * FROM language_changes QUALIFY row_number() OVER (PARTITION BY Language_ID ORDER BY seq DESC) = 1
), upserted AS (
  SELECT Language_ID, Language_Name, ISO_Code, Family_ID, Genus_ID, Status, Macroarea, Latitude, Longitude, Countrycodes
  FROM wh_languages WHERE Language_ID NOT IN (SELECT Language_ID FROM latest)
  UNION ALL
  SELECT Language_ID, Language_Name, ISO_Code, Family_ID, Genus_ID, Status, Macroarea, Latitude, Longitude, Countrycodes
  FROM latest WHERE op <> 'D'
), wide AS (
  SELECT l.Language_ID, l.Language_Name, l.ISO_Code, f.Family_Name, g.Genus_Name,
    lower(trim(replace(replace(l.Status, '''', ''), chr(10), ''), ' ')) AS Status,
    l.Macroarea, l.Latitude, l.Longitude, l.Countrycodes
  FROM upserted l LEFT JOIN wh_families f ON l.Family_ID = f.Family_ID LEFT JOIN wh_genera g ON l.Genus_ID = g.Genus_ID
)
