-- Child rows whose non-null family or genus id matches no parent row, each once.
WITH fam AS (SELECT * FROM wh_families), gen AS (SELECT * FROM wh_genera), lang AS (SELECT * FROM wh_languages),
{constraints}
SELECT DISTINCT * FROM fk
