-- Every family ranked by rate, ties by name.
WITH {wide}, r AS (
  SELECT Family_Name, CAST(count(*) AS BIGINT) AS Total_Languages,
    CAST(sum(CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END) AS BIGINT) AS Endangered_Languages
  FROM wide GROUP BY Family_Name
)
SELECT CAST(row_number() OVER (ORDER BY {rate} DESC, Family_Name ASC NULLS FIRST) AS INTEGER) AS Position,
  Family_Name, Total_Languages, Endangered_Languages, {rate} AS Endangerment_Rate_Percentage
FROM r
