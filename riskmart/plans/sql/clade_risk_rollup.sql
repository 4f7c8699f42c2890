-- Languages below every group of the tree, and how many are at risk.
WITH RECURSIVE lines AS (
  SELECT pk, name, level, CASE WHEN father_pk IN ('', 'NULL', 'NaN') THEN NULL ELSE father_pk END AS up,
    CASE WHEN status IS NULL OR status IN ('', 'NULL', 'NaN') THEN 'unknown'
      ELSE lower(trim(replace(replace(status, '''', ''), chr(10), ''), {ws})) END AS status
  FROM languoids QUALIFY row_number() OVER (PARTITION BY pk ORDER BY line_no) = 1
), above(pk, top) AS (
  SELECT l.pk, p.pk FROM lines l JOIN lines p ON p.pk = l.up
  UNION SELECT a.pk, p.pk FROM above a JOIN lines l ON l.pk = a.top JOIN lines p ON p.pk = l.up
), counts AS (
  SELECT f.pk, f.name, CAST(count(l.pk) AS BIGINT) AS Total_Languages,
    CAST(count(l.pk) FILTER (WHERE l.status IN ({at_risk})) AS BIGINT) AS Endangered_Languages
  FROM lines f LEFT JOIN above a ON a.top = f.pk LEFT JOIN lines l ON l.pk = a.pk AND l.level = 'language'
  WHERE f.level = 'family' GROUP BY f.pk, f.name
)
SELECT pk, name, Total_Languages, Endangered_Languages,
  CASE WHEN Total_Languages > 0 THEN {rate} END AS Endangerment_Rate_Percentage
FROM counts
