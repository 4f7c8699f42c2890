-- Rows, at-risk rows and the rounded at-risk percentage per Family_Name.
WITH {wide}, r AS (
  SELECT Family_Name, CAST(count(*) AS BIGINT) AS Total_Languages,
    CAST(sum(CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END) AS BIGINT) AS Endangered_Languages
  FROM wide GROUP BY Family_Name
)
SELECT Family_Name, Total_Languages, Endangered_Languages, {rate} AS Endangerment_Rate_Percentage FROM r
