WITH empty_board AS (SELECT * FROM hb WHERE false),
calls AS (
  SELECT DISTINCT a.eid, a.ag_id, a.tycod, a.sub_tycod, a.ad_ts, a.udts, a.xdts, a.num_1,
         c.estnum, c.edirpre, c.efeanme, c.efeatyp, c.xstreet1, c.xstreet2, a.esz
  FROM ae a JOIN ce c ON a.eid = c.eid
  WHERE a.ad_ts > '20260314115200'
),
latest AS (
  SELECT * FROM calls
  QUALIFY row_number() OVER (
    PARTITION BY eid, num_1, ad_ts
    ORDER BY udts DESC NULLS LAST, ag_id DESC NULLS LAST, tycod DESC NULLS LAST, sub_tycod DESC NULLS LAST,
             xdts DESC NULLS LAST, estnum DESC NULLS LAST, edirpre DESC NULLS LAST, efeanme DESC NULLS LAST,
             efeatyp DESC NULLS LAST, xstreet1 DESC NULLS LAST, xstreet2 DESC NULLS LAST, esz DESC NULLS LAST) = 1
),
up AS (
  SELECT b.eid, l.ag_id, l.tycod, l.sub_tycod, b.ad_ts, l.udts, l.xdts, b.num_1, l.estnum, l.edirpre, l.efeanme,
         l.efeatyp, l.xstreet1, l.xstreet2, l.esz, b.comments, b.unit_count
  FROM empty_board b JOIN latest l ON b.eid IS NOT DISTINCT FROM l.eid AND b.num_1 IS NOT DISTINCT FROM l.num_1 AND b.ad_ts IS NOT DISTINCT FROM l.ad_ts
  UNION ALL
  SELECT b.* FROM empty_board b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE b.eid IS NOT DISTINCT FROM l.eid AND b.num_1 IS NOT DISTINCT FROM l.num_1 AND b.ad_ts IS NOT DISTINCT FROM l.ad_ts)
  UNION ALL
  SELECT l.*, CAST(NULL AS VARCHAR) AS comments, CAST(NULL AS BIGINT) AS unit_count
  FROM latest l WHERE NOT EXISTS (SELECT 1 FROM empty_board b WHERE b.eid IS NOT DISTINCT FROM l.eid AND b.num_1 IS NOT DISTINCT FROM l.num_1 AND b.ad_ts IS NOT DISTINCT FROM l.ad_ts)
),
ccalls AS (
  SELECT DISTINCT eid, num_1, ad_ts FROM ae WHERE ad_ts > '20260314115200'
),
txt AS (
  SELECT eid,
         substr(string_agg(comm, ' ' ORDER BY cdts ASC NULLS LAST, lin_grp ASC NULLS LAST,
                           lin_ord ASC NULLS LAST, comm ASC NULLS LAST), 1, 4000) AS comments
  FROM evk WHERE kept AND eid IN (SELECT eid FROM ccalls) GROUP BY eid
),
com AS (
  SELECT c.eid, c.num_1, c.ad_ts, t.comments FROM ccalls c JOIN txt t ON c.eid = t.eid
),
ucalls AS (
  SELECT DISTINCT eid, num_1, ag_id, ad_ts FROM ae WHERE ad_ts > '20260314113500'
),
cnt AS (
  SELECT c.eid, c.num_1, c.ag_id, c.ad_ts, CAST(COUNT(DISTINCT u.unid) AS BIGINT) AS unit_count
  FROM ucalls c
  JOIN uh u ON c.eid = u.eid AND c.num_1 = u.num_1 AND c.ag_id = u.ag_id AND u.unit_status = 'AR'
  GROUP BY c.eid, c.num_1, c.ag_id, c.ad_ts
),
m1 AS (
  SELECT b.eid, b.ag_id, b.tycod, b.sub_tycod, b.ad_ts, b.udts, b.xdts, b.num_1, b.estnum, b.edirpre, b.efeanme, b.efeatyp, b.xstreet1, b.xstreet2, b.esz, CASE WHEN s.hit THEN s.comments ELSE b.comments END AS comments, b.unit_count
  FROM up b LEFT JOIN (SELECT *, true AS hit FROM com) s
    ON b.eid IS NOT DISTINCT FROM s.eid AND b.num_1 IS NOT DISTINCT FROM s.num_1 AND b.ad_ts IS NOT DISTINCT FROM s.ad_ts
),
m2 AS (
  SELECT b.eid, b.ag_id, b.tycod, b.sub_tycod, b.ad_ts, b.udts, b.xdts, b.num_1, b.estnum, b.edirpre, b.efeanme, b.efeatyp, b.xstreet1, b.xstreet2, b.esz, b.comments, CASE WHEN s.hit THEN s.unit_count ELSE b.unit_count END AS unit_count
  FROM m1 b LEFT JOIN (SELECT *, true AS hit FROM cnt) s
    ON b.eid = s.eid AND b.num_1 = s.num_1 AND b.ad_ts = s.ad_ts AND b.ag_id = s.ag_id
)
SELECT * FROM m2 WHERE xdts IS NULL AND NOT coalesce(substr(ad_ts, 1, 14) < '20260314100000', false)
