WITH ccalls AS (
  SELECT DISTINCT eid, num_1, ad_ts FROM ae WHERE ad_ts > '20260314115400'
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
m1 AS (
  SELECT b.eid, b.ag_id, b.tycod, b.sub_tycod, b.ad_ts, b.udts, b.xdts, b.num_1, b.estnum, b.edirpre, b.efeanme, b.efeatyp, b.xstreet1, b.xstreet2, b.esz, CASE WHEN s.hit THEN s.comments ELSE b.comments END AS comments, b.unit_count
  FROM hb b LEFT JOIN (SELECT *, true AS hit FROM com) s
    ON b.eid IS NOT DISTINCT FROM s.eid AND b.num_1 IS NOT DISTINCT FROM s.num_1 AND b.ad_ts IS NOT DISTINCT FROM s.ad_ts
)
SELECT * FROM m1
