-- The wide table after the whole change log.
WITH {upserted}
SELECT * FROM wide
