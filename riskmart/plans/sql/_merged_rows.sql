-- Shared fragment: kept rows of the three raw sources merged into cleaned language rows.
lr AS (
  SELECT *, CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN '' ELSE glottocode END AS k
  FROM language_records
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1
), lo AS (
  SELECT CASE WHEN id IS NULL OR id IN ('', 'NULL', 'NaN') THEN '' ELSE id END AS k,
    CASE WHEN status IS NULL OR status IN ('', 'NULL', 'NaN') THEN 'unknown'
         ELSE lower(trim(replace(replace(status, '''', ''), chr(10), ''), {ws})) END AS Status_Cleaned
  FROM languoids
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1
), gp AS (
  SELECT CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN '' ELSE glottocode END AS k,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon,
    CASE WHEN macroarea IS NULL OR macroarea IN ('', 'NULL', 'NaN') THEN NULL ELSE macroarea END AS macro
  FROM geo_points
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1
), m AS (
  SELECT lr.line_no,
    nullif(lr.k, '') AS Language_ID,
    trim(lr.Name, {ws}) AS Language_Name,
    CASE WHEN lr.iso_code IN ('', 'NULL', 'NaN') THEN NULL ELSE lr.iso_code END AS ISO_Code,
    CASE WHEN lr.family IS NULL OR lr.family IN ('', 'NULL', 'NaN') THEN 'unknown' ELSE lower(trim(lr.family, {ws})) END AS Family_Name,
    CASE WHEN lr.genus IS NULL OR lr.genus IN ('', 'NULL', 'NaN') THEN 'unknown' ELSE lower(trim(lr.genus, {ws})) END AS Genus_Name,
    coalesce(lo.Status_Cleaned, 'unknown') AS Status,
    coalesce(gp.macro, CASE WHEN lr.macroarea IN ('', 'NULL', 'NaN') THEN NULL ELSE lr.macroarea END) AS Macroarea,
    coalesce(gp.lat, CASE WHEN isnan(lr.latitude) THEN NULL ELSE lr.latitude END) AS Latitude,
    coalesce(gp.lon, CASE WHEN isnan(lr.longitude) THEN NULL ELSE lr.longitude END) AS Longitude,
    CASE WHEN lr.countrycodes IN ('', 'NULL', 'NaN') THEN NULL ELSE lr.countrycodes END AS Countrycodes
  FROM lr LEFT JOIN lo ON lr.k = lo.k LEFT JOIN gp ON lr.k = gp.k
), fam AS (
  SELECT Family_Name, CAST(row_number() OVER (ORDER BY min(line_no)) AS INTEGER) AS Family_ID
  FROM m GROUP BY Family_Name
), gen AS (
  SELECT g.Genus_Name, g.Family_Name, CAST(row_number() OVER (ORDER BY g.first) AS INTEGER) AS Genus_ID
  FROM (SELECT Genus_Name, Family_Name, min(line_no) AS first FROM m GROUP BY Genus_Name, Family_Name) g
)
