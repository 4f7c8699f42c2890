-- The conformed language table with numbered family and genus ids.
WITH {merged}
SELECT m.Language_ID, m.Language_Name, m.ISO_Code, fam.Family_ID, gen.Genus_ID, m.Status, m.Macroarea,
  m.Latitude, m.Longitude, m.Countrycodes
FROM m JOIN fam ON m.Family_Name = fam.Family_Name
JOIN gen ON m.Genus_Name = gen.Genus_Name AND m.Family_Name = gen.Family_Name
