-- Kept language records with both sources' coordinates and macroarea side by side.
WITH {merged}
SELECT lr.line_no, lr.glottocode,
  CASE WHEN isnan(lr.latitude) THEN NULL ELSE lr.latitude END AS Latitude_WALS,
  CASE WHEN isnan(lr.longitude) THEN NULL ELSE lr.longitude END AS Longitude_WALS,
  CASE WHEN lr.macroarea IS NULL OR lr.macroarea IN ('', 'NULL', 'NaN') THEN NULL ELSE lr.macroarea END AS Macroarea_WALS,
  gp.lat AS Latitude_Geo, gp.lon AS Longitude_Geo, gp.macro AS Macroarea_Geo
FROM lr LEFT JOIN gp ON lr.k = gp.k
