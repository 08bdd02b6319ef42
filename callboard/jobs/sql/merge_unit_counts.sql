WITH ucalls AS (
  SELECT DISTINCT eid, num_1, ag_id, ad_ts FROM ae WHERE ad_ts > '20260314113700'
),
cnt AS (
  SELECT c.eid, c.num_1, c.ag_id, c.ad_ts, CAST(COUNT(DISTINCT u.unid) AS BIGINT) AS unit_count
  FROM ucalls c
  JOIN uh u ON c.eid = u.eid AND c.num_1 = u.num_1 AND c.ag_id = u.ag_id AND u.unit_status = 'AR'
  GROUP BY c.eid, c.num_1, c.ag_id, c.ad_ts
),
m2 AS (
  SELECT b.eid, b.ag_id, b.tycod, b.sub_tycod, b.ad_ts, b.udts, b.xdts, b.num_1, b.estnum, b.edirpre, b.efeanme, b.efeatyp, b.xstreet1, b.xstreet2, b.esz, b.comments, CASE WHEN s.hit THEN s.unit_count ELSE b.unit_count END AS unit_count
  FROM hb b LEFT JOIN (SELECT *, true AS hit FROM cnt) s
    ON b.eid = s.eid AND b.num_1 = s.num_1 AND b.ad_ts = s.ad_ts AND b.ag_id = s.ag_id
)
SELECT * FROM m2
