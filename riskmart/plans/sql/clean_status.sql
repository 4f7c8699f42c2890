-- Each languoid line's status cleaned: 'unknown' when missing, else quotes and line
-- feeds removed, Unicode white space trimmed, lower-cased.
SELECT line_no, id,
  CASE WHEN status IS NULL OR status IN ('', 'NULL', 'NaN') THEN 'unknown'
       ELSE lower(trim(replace(replace(status, '''', ''), chr(10), ''), {ws})) END AS Status_Cleaned
FROM languoids
