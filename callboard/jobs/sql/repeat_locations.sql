WITH parts AS (
  SELECT eid,
         NULLIF(upper(regexp_replace(estnum, '^\s+|\s+$', '', 'g')), '') AS p1,
         NULLIF(upper(regexp_replace(edirpre, '^\s+|\s+$', '', 'g')), '') AS p2,
         NULLIF(upper(regexp_replace(efeanme, '^\s+|\s+$', '', 'g')), '') AS p3,
         NULLIF(upper(regexp_replace(efeatyp, '^\s+|\s+$', '', 'g')), '') AS p4
  FROM ce
),
addr AS (
  SELECT DISTINCT eid, NULLIF(concat_ws(' ', p1, p2, p3, p4), '') AS address FROM parts
),
entries AS (SELECT eid, min(entered) AS entered FROM aet GROUP BY eid HAVING min(entered) IS NOT NULL),
inc AS (SELECT a.eid, a.address, e.entered FROM addr a JOIN entries e ON a.eid = e.eid WHERE a.address IS NOT NULL),
pairs AS (
  SELECT x.eid, x.address, y.eid AS prior_eid, date_diff('second', y.entered, x.entered) AS gap_s,
         row_number() OVER (PARTITION BY x.eid, x.address ORDER BY y.entered DESC, y.eid DESC) AS rn
  FROM inc x JOIN inc y ON x.address = y.address AND y.eid <> x.eid
   AND y.entered <= x.entered AND y.entered >= x.entered - INTERVAL 3600 SECOND
   AND (y.entered < x.entered OR y.eid < x.eid)
)
SELECT eid, address, prior_eid, gap_s FROM pairs WHERE rn = 1
