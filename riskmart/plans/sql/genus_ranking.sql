-- Genera with at least five languages ranked by rate, ties by family then genus.
WITH {wide}, r AS (
  SELECT Family_Name, Genus_Name, CAST(count(*) AS BIGINT) AS Total_Languages,
    CAST(sum(CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END) AS BIGINT) AS Endangered_Languages
  FROM wide GROUP BY Family_Name, Genus_Name
)
SELECT CAST(row_number() OVER (ORDER BY {rate} DESC, Family_Name ASC NULLS FIRST, Genus_Name ASC NULLS FIRST) AS INTEGER) AS Position,
  Family_Name, Genus_Name, Total_Languages, Endangered_Languages, {rate} AS Endangerment_Rate_Percentage
FROM r WHERE Total_Languages >= 5
