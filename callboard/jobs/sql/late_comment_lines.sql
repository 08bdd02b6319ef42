WITH calls AS (SELECT DISTINCT eid, num_1, ad_ts, entered FROM aet WHERE entered IS NOT NULL)
SELECT c.eid, c.num_1, c.ad_ts, l.cdts, l.comm, date_diff('second', c.entered, l.written) AS seconds_after
FROM calls c JOIN evt l ON c.eid = l.eid
WHERE l.kept AND l.written IS NOT NULL AND date_diff('second', c.entered, l.written) > 480
