-- Late and already replaced changes per delivered batch.
SELECT a.delivered_at, count(*) AS Changes,
  count(*) FILTER (WHERE a.changed_at < (SELECT max(b.changed_at) FROM change_arrivals b WHERE b.delivered_at < a.delivered_at)) AS Late_Changes,
  count(*) FILTER (WHERE a.seq < (SELECT max(b.seq) FROM change_arrivals b WHERE b.delivered_at <= a.delivered_at AND b.Language_ID = a.Language_ID)) AS Superseded_Changes
FROM change_arrivals a GROUP BY a.delivered_at
