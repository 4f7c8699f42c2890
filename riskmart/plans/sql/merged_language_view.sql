-- The three kept sources merged into one ten-column view with names.
WITH {merged}
SELECT Language_ID, Language_Name, ISO_Code, Family_Name, Genus_Name, Status, Macroarea, Latitude, Longitude, Countrycodes FROM m
