-- Map markers per web-map tile, each zoom level counted on its own.
WITH {wide}, m AS (
  SELECT CAST(Latitude AS DOUBLE) AS lat, CAST(Longitude AS DOUBLE) AS lon, contains(Status, 'endangered') AS red
  FROM wide WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
), t AS (
  SELECT z, red, 2 ** z * (lon + 180) / 360 AS x,
    CASE WHEN lat <= -89 THEN 2 ** z WHEN lat >= 89 THEN 0
      ELSE 2 ** z * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 END AS y
  FROM m, range(2, 11) AS zooms(z)
)
SELECT CAST(z AS INT) AS Zoom, CAST(greatest(0, least(2 ** z - 1, floor(x))) AS INT) AS Tile_X,
  CAST(greatest(0, least(2 ** z - 1, floor(y))) AS INT) AS Tile_Y,
  count(*) AS Markers, count(*) FILTER (WHERE red) AS Red_Markers
FROM t GROUP BY ALL
