-- Rows, missing codes, repeated codes, kept rows and orphans per raw source.
WITH k AS (
  SELECT 'languoids' AS source, CASE WHEN id IS NULL OR id IN ('', 'NULL', 'NaN') THEN '' ELSE id END AS k FROM languoids
  UNION ALL
  SELECT 'language_records', CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN '' ELSE glottocode END FROM language_records
  UNION ALL
  SELECT 'geo_points', CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN '' ELSE glottocode END FROM geo_points
), c AS (
  SELECT source, k, count(*) AS n FROM k GROUP BY source, k
), parent AS (
  SELECT k FROM c WHERE source = 'languoids'
)
SELECT source,
  CAST(sum(n) AS BIGINT) AS Rows,
  CAST(coalesce(sum(CASE WHEN k = '' THEN n END), 0) AS BIGINT) AS Missing_Codes,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS Repeated_Codes,
  CAST(count(*) AS BIGINT) AS Kept_Rows,
  CASE WHEN source = 'languoids' THEN NULL
       ELSE CAST(count(*) FILTER (WHERE k NOT IN (SELECT k FROM parent)) AS BIGINT) END AS Orphans
FROM c GROUP BY source
