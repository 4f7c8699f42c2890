-- The wide language table: names in place of ids, status cleaned as the refresh does.
WITH {wide}
SELECT * FROM wide
