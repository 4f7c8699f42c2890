-- The genus dimension plus the delivery's new (genus, family id) pairs.
WITH lr AS (
  SELECT line_no,
    CASE WHEN family IS NULL OR family IN ('', 'NULL', 'NaN') THEN 'unknown' ELSE lower(trim(family, {ws})) END AS Family_Name,
    CASE WHEN genus IS NULL OR genus IN ('', 'NULL', 'NaN') THEN 'unknown' ELSE lower(trim(genus, {ws})) END AS Genus_Name,
    CASE WHEN glottocode IS NULL OR glottocode IN ('', 'NULL', 'NaN') THEN '' ELSE glottocode END AS k
  FROM language_records
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no) = 1
), newfam AS (
  SELECT Family_Name, min(line_no) AS first FROM lr
  WHERE Family_Name NOT IN (SELECT Family_Name FROM wh_families WHERE Family_Name IS NOT NULL)
  GROUP BY Family_Name
), allfam AS (
  SELECT Family_ID, Family_Name FROM wh_families
  UNION ALL
  SELECT CAST((SELECT coalesce(max(Family_ID), 0) FROM wh_families) + row_number() OVER (ORDER BY first) AS INTEGER), Family_Name FROM newfam
), fid AS (
  SELECT Family_Name, min(Family_ID) AS Family_ID FROM allfam WHERE Family_Name IS NOT NULL GROUP BY Family_Name
), pairs AS (
  SELECT lr.Genus_Name, fid.Family_ID, min(lr.line_no) AS first
  FROM lr LEFT JOIN fid ON lr.Family_Name = fid.Family_Name GROUP BY lr.Genus_Name, fid.Family_ID
), new AS (
  SELECT * FROM pairs p WHERE NOT EXISTS (
    SELECT 1 FROM wh_genera g WHERE g.Genus_Name = p.Genus_Name AND g.Family_ID = p.Family_ID)
)
SELECT Genus_ID, Genus_Name, Family_ID FROM wh_genera
UNION ALL
SELECT CAST((SELECT coalesce(max(Genus_ID), 0) FROM wh_genera) + row_number() OVER (ORDER BY first, Genus_Name, Family_ID) AS INTEGER),
  Genus_Name, CAST(Family_ID AS INTEGER) FROM new
