-- Rates per listed country; a row counts once for each distinct code, and rows without one form the null country.
WITH {wide}, listed AS (
  SELECT CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END AS risk,
    list_distinct(list_filter(string_split(coalesce(Countrycodes, ''), ' '), lambda c: c <> '')) AS codes FROM wide
), placed AS (
  SELECT unnest(codes) AS Country, risk, len(codes) AS n FROM listed WHERE len(codes) > 0
  UNION ALL SELECT NULL, risk, 0 FROM listed WHERE len(codes) = 0
), r AS (
  SELECT Country, CAST(count(*) AS BIGINT) AS Total_Languages, CAST(sum(risk) AS BIGINT) AS Endangered_Languages,
    CAST(count(*) FILTER (risk = 1 AND n <= 1) AS BIGINT) AS Endangered_Only_Here
  FROM placed GROUP BY Country
)
SELECT *, {rate} AS Endangerment_Rate_Percentage FROM r
