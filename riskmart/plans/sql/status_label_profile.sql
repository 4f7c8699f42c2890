-- Distinct raw status spellings with counts, cleaned label and at-risk flag.
WITH p AS (
  SELECT status AS Raw_Status, CAST(count(*) AS BIGINT) AS Rows FROM languoids GROUP BY status
), c AS (
  SELECT Raw_Status, Rows,
    CASE WHEN Raw_Status IS NULL OR Raw_Status IN ('', 'NULL', 'NaN') THEN 'unknown'
         ELSE lower(trim(replace(replace(Raw_Status, '''', ''), chr(10), ''), {ws})) END AS Cleaned
  FROM p
)
SELECT Raw_Status, Rows, Cleaned, Cleaned IN ({at_risk}) AS At_Risk FROM c
