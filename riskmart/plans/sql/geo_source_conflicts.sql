-- Kept language records whose own geography differs from the geography export's, with the distance by the haversine formula.
WITH {merged}, j AS (
  SELECT lr.line_no, lr.glottocode,
    CASE WHEN isnan(lr.latitude) THEN NULL ELSE lr.latitude END AS la, CASE WHEN isnan(lr.longitude) THEN NULL ELSE lr.longitude END AS lo,
    CASE WHEN lr.macroarea IN ('', 'NULL', 'NaN') THEN NULL ELSE lr.macroarea END AS m,
    gp.lat AS gla, gp.lon AS glo, gp.macro AS gm
  FROM lr LEFT JOIN gp ON lr.k = gp.k
), c AS (
  SELECT *, coalesce(m <> gm, false) AS differs,
    (gla IS NULL AND glo IS NOT NULL AND la IS NOT NULL) OR (glo IS NULL AND gla IS NOT NULL AND lo IS NOT NULL) AS mixed
  FROM j
)
SELECT line_no, glottocode,
  CASE WHEN la BETWEEN -90 AND 90 AND gla BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180 AND glo BETWEEN -180 AND 180
    THEN round(2 * 6371 * asin(least(1, sqrt(sin(radians(gla - la) / 2) ** 2 + cos(radians(la)) * cos(radians(gla)) * sin(radians(glo - lo) / 2) ** 2))), 3)
  END AS Distance_km, differs AS Macroarea_Differs, mixed AS Mixed_Point
FROM c WHERE differs OR mixed OR coalesce(la <> gla, false) OR coalesce(lo <> glo, false)
