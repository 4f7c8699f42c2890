-- Codes held by more than one line in each raw source; all missing codes are one value.
WITH k AS (
  SELECT 'languoids' AS source, CASE WHEN id IS NULL OR id IN ('', 'NULL', 'NaN') THEN NULL ELSE id END AS key_value FROM languoids
  UNION ALL
  SELECT 'language_records', CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN NULL ELSE glottocode END FROM language_records
  UNION ALL
  SELECT 'geo_points', CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN NULL ELSE glottocode END FROM geo_points
)
SELECT source, key_value, CAST(count(*) AS BIGINT) AS Occurrences FROM k GROUP BY source, key_value HAVING count(*) > 1
