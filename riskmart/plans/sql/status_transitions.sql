-- Changes that gave a language another status than it had before.
WITH log AS (
  SELECT DISTINCT Language_ID, seq, changed_at, op, lower(trim(replace(replace(Status, '''', ''), chr(10), ''), ' ')) AS status
  FROM language_changes
), base AS (
  SELECT Language_ID, lower(trim(replace(replace(any_value(Status), '''', ''), chr(10), ''), ' ')) AS status
  FROM wh_languages GROUP BY Language_ID HAVING count(*) = 1
), events AS (
  SELECT Language_ID, -1 AS seq, NULL AS changed_at, 'base' AS op, status FROM base
  UNION ALL SELECT Language_ID, seq, changed_at, op, status FROM log
), steps AS (
  SELECT *, lag(op) OVER w AS old_op, lag(status) OVER w AS old_status
  FROM events WINDOW w AS (PARTITION BY Language_ID ORDER BY seq)
)
SELECT Language_ID, seq, changed_at, old_status AS Old_Status, status AS New_Status,
  CAST(coalesce(status IN ({at_risk}), false) AS INTEGER) - CAST(coalesce(old_status IN ({at_risk}), false) AS INTEGER) AS Risk_Shift
FROM steps
WHERE op IN ('I', 'U') AND old_op <> 'D' AND old_status IS DISTINCT FROM status
