WITH tr AS (
  SELECT DISTINCT trigger_id, subscriber_id, NULLIF(upper(regexp_replace(address, '^\s+|\s+$', '', 'g')), '') AS address,
         NULLIF(tycod, '') AS tycod, NULLIF(sub_tycod, '') AS sub_tycod, min_units
  FROM triggers
),
places AS (
  SELECT DISTINCT eid, concat_ws(' ',
         NULLIF(upper(regexp_replace(estnum, '^\s+|\s+$', '', 'g')), ''), NULLIF(upper(regexp_replace(edirpre, '^\s+|\s+$', '', 'g')), ''),
         NULLIF(upper(regexp_replace(efeanme, '^\s+|\s+$', '', 'g')), ''), NULLIF(upper(regexp_replace(efeatyp, '^\s+|\s+$', '', 'g')), '')) AS address
  FROM ce
),
arrived AS (
  SELECT c.eid, c.num_1, c.ag_id, c.ad_ts, count(DISTINCT u.unid) AS units
  FROM (SELECT DISTINCT eid, num_1, ag_id, ad_ts FROM ae) c
  JOIN uh u ON c.eid = u.eid AND c.num_1 = u.num_1 AND c.ag_id = u.ag_id AND u.unit_status = 'AR'
  GROUP BY ALL
),
calls AS (
  SELECT l.eid, l.tycod, l.sub_tycod, a.units, row_number() OVER () AS id
  FROM lv l LEFT JOIN arrived a ON l.eid = a.eid AND l.num_1 = a.num_1 AND l.ag_id = a.ag_id AND l.ad_ts = a.ad_ts
),
met AS (
  SELECT t.*, c.id, c.eid, (t.min_units IS NULL OR c.units >= t.min_units) IS TRUE AS enough
  FROM tr t JOIN calls c
    ON (t.tycod IS NULL OR t.tycod = c.tycod) AND (t.sub_tycod IS NULL OR t.sub_tycod = c.sub_tycod)
   AND (t.address IS NULL OR (c.eid, t.address) IN (SELECT (eid, address) FROM places))
  WHERE COALESCE(t.address, t.tycod, t.sub_tycod, CAST(t.min_units AS VARCHAR)) IS NOT NULL
)
SELECT tr.*, count(met.id) FILTER (met.enough) AS calls, count(DISTINCT met.eid) FILTER (met.enough) AS incidents,
       count(met.id) AS calls_any_units
FROM tr LEFT JOIN met ON tr.trigger_id = met.trigger_id AND tr.subscriber_id = met.subscriber_id
  AND tr.address IS NOT DISTINCT FROM met.address AND tr.tycod IS NOT DISTINCT FROM met.tycod
  AND tr.sub_tycod IS NOT DISTINCT FROM met.sub_tycod AND tr.min_units IS NOT DISTINCT FROM met.min_units
GROUP BY ALL
