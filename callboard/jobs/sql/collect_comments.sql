WITH calls AS (
  SELECT DISTINCT eid, num_1, ad_ts FROM ae WHERE ad_ts > '20260314115200'
),
txt AS (
  SELECT eid,
         substr(string_agg(comm, ' ' ORDER BY cdts ASC NULLS LAST, lin_grp ASC NULLS LAST,
                           lin_ord ASC NULLS LAST, comm ASC NULLS LAST), 1, 4000) AS comments
  FROM evk
  WHERE kept AND eid IN (SELECT eid FROM calls)
  GROUP BY eid
)
SELECT c.eid, c.num_1, c.ad_ts, t.comments FROM calls c JOIN txt t ON c.eid = t.eid
