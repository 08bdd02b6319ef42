WITH calls AS (SELECT DISTINCT eid, num_1, ag_id, ad_ts FROM ae)
SELECT c.eid, c.num_1, c.ag_id, c.ad_ts, CAST(count(DISTINCT u.unid) AS BIGINT) AS unit_count
FROM calls c JOIN uh u ON c.eid = u.eid AND c.num_1 = u.num_1 AND c.ag_id = u.ag_id AND u.unit_status = 'AR'
GROUP BY c.eid, c.num_1, c.ag_id, c.ad_ts
