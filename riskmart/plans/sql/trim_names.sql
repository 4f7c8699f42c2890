-- The name column of each raw source trimmed of Unicode white space.
SELECT 'languoids' AS source, line_no, trim(name, {ws}) AS Name_Trimmed FROM languoids
UNION ALL
SELECT 'language_records', line_no, trim(Name, {ws}) FROM language_records
UNION ALL
SELECT 'geo_points', line_no, trim(name, {ws}) FROM geo_points
