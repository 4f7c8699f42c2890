-- Each family, genus and macroarea rate with its Wilson score interval (z = 1.96), in percent.
WITH {wide}, flagged AS (
  SELECT *, CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END AS risk FROM wide
), groups AS (
  SELECT 'family' AS Report, Family_Name AS Group_1, NULL AS Group_2, count(*) AS n, sum(risk) AS e FROM flagged GROUP BY Family_Name
  UNION ALL SELECT 'genus', Family_Name, Genus_Name, count(*), sum(risk) FROM flagged GROUP BY Family_Name, Genus_Name
  UNION ALL SELECT 'macroarea', Macroarea, NULL, count(*), sum(risk) FROM flagged GROUP BY Macroarea
), r AS (
  SELECT Report, Group_1, Group_2, CAST(n AS BIGINT) AS Total_Languages, CAST(e AS BIGINT) AS Endangered_Languages,
    CAST(e AS DOUBLE) / n AS p, 1.96::DOUBLE * 1.96::DOUBLE AS zz FROM groups
)
SELECT Report, Group_1, Group_2, Total_Languages, Endangered_Languages, {rate} AS Endangerment_Rate_Percentage,
  CASE WHEN Endangered_Languages = 0 THEN 0 ELSE 100 * (p + zz / (2 * Total_Languages)
    - sqrt(zz * p * (1 - p) / Total_Languages + zz * zz / (4 * Total_Languages * Total_Languages))) / (1 + zz / Total_Languages) END AS Lower_Percentage,
  CASE WHEN Endangered_Languages = Total_Languages THEN 100 ELSE 100 * (p + zz / (2 * Total_Languages)
    + sqrt(zz * p * (1 - p) / Total_Languages + zz * zz / (4 * Total_Languages * Total_Languages))) / (1 + zz / Total_Languages) END AS Upper_Percentage
FROM r
