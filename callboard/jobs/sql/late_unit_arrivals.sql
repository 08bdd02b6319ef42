WITH calls AS (SELECT DISTINCT eid, num_1, ag_id, ad_ts, entered FROM aet WHERE entered IS NOT NULL),
firsts AS (
  SELECT eid, num_1, ag_id, unid, min(status_at) AS first_arrival_at FROM uht
  WHERE unit_status = 'AR' AND unid IS NOT NULL AND status_at IS NOT NULL GROUP BY eid, num_1, ag_id, unid
)
SELECT c.eid, c.num_1, c.ag_id, c.ad_ts, f.unid, f.first_arrival_at,
       date_diff('second', c.entered, f.first_arrival_at) AS seconds_after
FROM calls c JOIN firsts f ON c.eid = f.eid AND c.num_1 = f.num_1 AND c.ag_id = f.ag_id
WHERE date_diff('second', c.entered, f.first_arrival_at) > 1500
