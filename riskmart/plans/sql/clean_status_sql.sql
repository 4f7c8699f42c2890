-- Warehouse statuses cleaned as the wide-table refresh does: spaces trimmed only.
SELECT Language_ID, lower(trim(replace(replace(Status, '''', ''), chr(10), ''), ' ')) AS Status_Cleaned
FROM wh_languages
