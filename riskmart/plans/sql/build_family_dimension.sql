-- Families numbered from 1 by first-seen line.
WITH {merged}
SELECT Family_ID, Family_Name FROM fam
