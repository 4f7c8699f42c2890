-- Per source and code, the line with the smallest line number.
WITH k AS (
  SELECT 'languoids' AS source, line_no, CASE WHEN id IS NULL OR id IN ('', 'NULL', 'NaN') THEN NULL ELSE id END AS key_value FROM languoids
  UNION ALL
  SELECT 'language_records', line_no, CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN NULL ELSE glottocode END FROM language_records
  UNION ALL
  SELECT 'geo_points', line_no, CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN NULL ELSE glottocode END FROM geo_points
)
SELECT source, min(line_no) AS line_no, key_value FROM k GROUP BY source, key_value
