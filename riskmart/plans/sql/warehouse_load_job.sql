-- Load findings with Countrycodes cut to 100 characters, foreign keys as missing_parent.
WITH fam AS (SELECT * FROM wh_families), gen AS (SELECT * FROM wh_genera),
lang AS (SELECT * REPLACE (substr(Countrycodes, 1, 100) AS Countrycodes) FROM wh_languages),
{constraints}
SELECT DISTINCT * FROM (
  SELECT * FROM findings
  UNION ALL SELECT table_name, 'missing_parent', column_name, key_value FROM fk
)
