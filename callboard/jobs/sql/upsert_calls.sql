WITH calls AS (
  SELECT DISTINCT a.eid, a.ag_id, a.tycod, a.sub_tycod, a.ad_ts, a.udts, a.xdts, a.num_1,
         c.estnum, c.edirpre, c.efeanme, c.efeatyp, c.xstreet1, c.xstreet2, a.esz
  FROM ae a JOIN ce c ON a.eid = c.eid
  WHERE a.ad_ts > '20260314115400'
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
  FROM hb b JOIN latest l ON b.eid IS NOT DISTINCT FROM l.eid AND b.num_1 IS NOT DISTINCT FROM l.num_1 AND b.ad_ts IS NOT DISTINCT FROM l.ad_ts
  UNION ALL
  SELECT b.* FROM hb b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE b.eid IS NOT DISTINCT FROM l.eid AND b.num_1 IS NOT DISTINCT FROM l.num_1 AND b.ad_ts IS NOT DISTINCT FROM l.ad_ts)
  UNION ALL
  SELECT l.*, CAST(NULL AS VARCHAR) AS comments, CAST(NULL AS BIGINT) AS unit_count
  FROM latest l WHERE NOT EXISTS (SELECT 1 FROM hb b WHERE b.eid IS NOT DISTINCT FROM l.eid AND b.num_1 IS NOT DISTINCT FROM l.num_1 AND b.ad_ts IS NOT DISTINCT FROM l.ad_ts)
)
SELECT * FROM up
