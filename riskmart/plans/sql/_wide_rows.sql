-- Shared fragment: the wide table over the warehouse tables, and the rate expression.
wide AS (
  SELECT l.Language_ID, l.Language_Name, l.ISO_Code, f.Family_Name, g.Genus_Name,
    lower(trim(replace(replace(l.Status, '''', ''), chr(10), ''), ' ')) AS Status,
    l.Macroarea, l.Latitude, l.Longitude, l.Countrycodes
  FROM wh_languages l
  LEFT JOIN wh_families f ON l.Family_ID = f.Family_ID
  LEFT JOIN wh_genera g ON l.Genus_ID = g.Genus_ID
)
