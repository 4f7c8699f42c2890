-- The family dimension plus the delivery's new names, ids continuing after the maximum.
WITH lr AS (
  SELECT line_no,
    CASE WHEN family IS NULL OR family IN ('', 'NULL', 'NaN') THEN 'unknown' ELSE lower(trim(family, {ws})) END AS Family_Name,
    CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN '' ELSE glottocode END AS k
  FROM language_records
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1
), new AS (
  SELECT Family_Name, min(line_no) AS first FROM lr
  WHERE Family_Name NOT IN (SELECT Family_Name FROM wh_families WHERE Family_Name IS NOT NULL)
  GROUP BY Family_Name
)
SELECT Family_ID, Family_Name FROM wh_families
UNION ALL
SELECT CAST((SELECT coalesce(max(Family_ID), 0) FROM wh_families) + row_number() OVER (ORDER BY first) AS INTEGER), Family_Name FROM new
