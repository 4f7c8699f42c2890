-- Each wide-table row flagged 1 when its status is an at-risk label.
WITH {wide}
SELECT Language_ID, Status, CAST(CASE WHEN Status IN ({at_risk}) THEN 1 ELSE 0 END AS INTEGER) AS At_Risk FROM wide
