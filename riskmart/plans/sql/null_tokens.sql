-- The raw language list with missing-value tokens ('', 'NULL', 'NaN') and NaN as nulls.
SELECT line_no,
  CASE WHEN glottocode IN ('', 'NULL', 'NaN') THEN NULL ELSE glottocode END AS glottocode,
  CASE WHEN Name IN ('', 'NULL', 'NaN') THEN NULL ELSE Name END AS Name,
  CASE WHEN iso_code IN ('', 'NULL', 'NaN') THEN NULL ELSE iso_code END AS iso_code,
  CASE WHEN family IN ('', 'NULL', 'NaN') THEN NULL ELSE family END AS family,
  CASE WHEN genus IN ('', 'NULL', 'NaN') THEN NULL ELSE genus END AS genus,
  CASE WHEN macroarea IN ('', 'NULL', 'NaN') THEN NULL ELSE macroarea END AS macroarea,
  CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
  CASE WHEN countrycodes IN ('', 'NULL', 'NaN') THEN NULL ELSE countrycodes END AS countrycodes
FROM language_records
