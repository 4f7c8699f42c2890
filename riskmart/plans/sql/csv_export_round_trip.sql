-- The language table after a CSV hand-off: missing strings as '', Countrycodes cut to 100.
SELECT coalesce(Language_ID, '') AS Language_ID, coalesce(Language_Name, '') AS Language_Name,
  coalesce(ISO_Code, '') AS ISO_Code, Family_ID, Genus_ID, coalesce(Status, '') AS Status,
  coalesce(Macroarea, '') AS Macroarea, Latitude, Longitude, substr(coalesce(Countrycodes, ''), 1, 100) AS Countrycodes
FROM wh_languages
