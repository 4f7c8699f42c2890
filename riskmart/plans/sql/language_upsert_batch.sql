-- wh_languages with the change log merged in.
WITH {upserted}
SELECT * FROM upserted
