-- Kept language-list and geography codes absent from the kept languoid codes.
WITH lo AS (
  SELECT DISTINCT CASE WHEN id IS NULL OR id IN ('', 'NULL', 'NaN') THEN '' ELSE id END AS k FROM languoids
), lr AS (
  SELECT CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN '' ELSE glottocode END AS k, line_no, Name FROM language_records
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1
), gp AS (
  SELECT CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN '' ELSE glottocode END AS k, line_no, name FROM geo_points
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1
)
SELECT 'language_records' AS source, nullif(k, '') AS key_value, trim(Name, {ws}) AS Name FROM lr WHERE k NOT IN (SELECT k FROM lo)
UNION ALL
SELECT 'geo_points', nullif(k, ''), trim(name, {ws}) FROM gp WHERE k NOT IN (SELECT k FROM lo)
