-- Per family, the rate before and after the change log, and the change.
WITH {upserted}, before AS (
  SELECT f.Family_Name, lower(trim(replace(replace(l.Status, '''', ''), chr(10), ''), ' ')) AS Status
  FROM wh_languages l LEFT JOIN wh_families f ON l.Family_ID = f.Family_ID LEFT JOIN wh_genera g ON l.Genus_ID = g.Genus_ID
), tagged AS (
  SELECT Family_Name, Status, true AS b FROM before
  UNION ALL SELECT Family_Name, Status, false FROM wide
), c AS (
  SELECT Family_Name,
    CAST(count(*) FILTER (WHERE b) AS BIGINT) AS tb,
    CAST(count(*) FILTER (WHERE b AND Status IN ({at_risk})) AS BIGINT) AS eb,
    CAST(count(*) FILTER (WHERE NOT b) AS BIGINT) AS ta,
    CAST(count(*) FILTER (WHERE NOT b AND Status IN ({at_risk})) AS BIGINT) AS ea
  FROM tagged GROUP BY Family_Name
), r AS (
  SELECT Family_Name, tb, eb, ta, ea,
    CASE WHEN tb > 0 THEN CAST(CAST((20000 * eb + tb) // (2 * tb) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS rb,
    CASE WHEN ta > 0 THEN CAST(CAST((20000 * ea + ta) // (2 * ta) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS ra
  FROM c
)
SELECT Family_Name, tb AS Total_Before, eb AS Endangered_Before, rb AS Rate_Before,
  ta AS Total_After, ea AS Endangered_After, ra AS Rate_After, CAST(ra - rb AS DECIMAL(6,2)) AS Rate_Change
FROM r
