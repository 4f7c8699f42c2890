-- Kept language records with the cleaned status of their kept languoid.
WITH {merged}
SELECT lr.line_no, lr.glottocode, lo.Status_Cleaned FROM lr LEFT JOIN lo ON lr.k = lo.k
