-- Every macroarea ranked by rate, ties by macroarea (null first, then '').
WITH {wide}, r AS (
  SELECT Macroarea, CAST(count(*) AS BIGINT) AS Total_Languages,
    CAST(sum(CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END) AS BIGINT) AS Endangered_Languages
  FROM wide GROUP BY Macroarea
)
SELECT CAST(row_number() OVER (ORDER BY {rate} DESC, Macroarea ASC NULLS FIRST) AS INTEGER) AS Position,
  Macroarea, Total_Languages, Endangered_Languages, {rate} AS Endangerment_Rate_Percentage
FROM r
