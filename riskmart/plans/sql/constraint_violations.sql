-- Key, required-column, uniqueness and length findings, each once.
WITH fam AS (SELECT * FROM wh_families), gen AS (SELECT * FROM wh_genera), lang AS (SELECT * FROM wh_languages),
{constraints}
SELECT DISTINCT * FROM findings
