-- The four ranked reports in one table.
WITH {wide}, fam AS (
  SELECT Family_Name, CAST(count(*) AS BIGINT) AS Total_Languages,
    CAST(sum(CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END) AS BIGINT) AS Endangered_Languages
  FROM wide GROUP BY Family_Name
), gen AS (
  SELECT Family_Name, Genus_Name, CAST(count(*) AS BIGINT) AS Total_Languages,
    CAST(sum(CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END) AS BIGINT) AS Endangered_Languages
  FROM wide GROUP BY Family_Name, Genus_Name
), mac AS (
  SELECT Macroarea, CAST(count(*) AS BIGINT) AS Total_Languages,
    CAST(sum(CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END) AS BIGINT) AS Endangered_Languages
  FROM wide GROUP BY Macroarea
)
SELECT 'family' AS Report, CAST(row_number() OVER (ORDER BY {rate} DESC, Family_Name ASC NULLS FIRST) AS INTEGER) AS Position,
  Family_Name AS Group_1, CAST(NULL AS VARCHAR) AS Group_2, Total_Languages, Endangered_Languages, {rate} AS Endangerment_Rate_Percentage
FROM fam
UNION ALL
SELECT 'genus', CAST(row_number() OVER (ORDER BY {rate} DESC, Family_Name ASC NULLS FIRST, Genus_Name ASC NULLS FIRST) AS INTEGER),
  Family_Name, Genus_Name, Total_Languages, Endangered_Languages, {rate}
FROM gen WHERE Total_Languages >= 5
UNION ALL
SELECT 'high_risk', CAST(row_number() OVER (ORDER BY {rate} DESC, Family_Name ASC NULLS FIRST) AS INTEGER),
  Family_Name, NULL, Total_Languages, Endangered_Languages, {rate}
FROM fam WHERE {rate} > 50
UNION ALL
SELECT 'macroarea', CAST(row_number() OVER (ORDER BY {rate} DESC, Macroarea ASC NULLS FIRST) AS INTEGER),
  Macroarea, NULL, Total_Languages, Endangered_Languages, {rate}
FROM mac
