WITH calls AS (SELECT DISTINCT eid, num_1, ag_id, ad_ts, entered FROM aet WHERE entered IS NOT NULL),
firsts AS (
  SELECT eid, num_1, ag_id, unid, min(status_at) AS at FROM uht
  WHERE unit_status = 'AR' AND unid IS NOT NULL AND status_at IS NOT NULL GROUP BY eid, num_1, ag_id, unid
),
delays AS (
  SELECT 'arrival' AS item, date_diff('second', c.entered, f.at) AS s
  FROM calls c JOIN firsts f ON c.eid = f.eid AND c.num_1 = f.num_1 AND c.ag_id = f.ag_id
  UNION ALL
  SELECT 'comment', date_diff('second', c.entered, l.written)
  FROM (SELECT DISTINCT eid, num_1, ad_ts, entered FROM calls) c JOIN evt l ON c.eid = l.eid WHERE l.kept AND l.written IS NOT NULL
  UNION ALL
  SELECT 'close', date_diff('second', entered, closed) FROM lv WHERE entered IS NOT NULL AND closed IS NOT NULL
)
SELECT i.item, CAST(m.minutes AS INTEGER) AS minutes, count(*) FILTER (d.s <= 60 * m.minutes) AS caught,
       count(*) FILTER (d.s > 60 * m.minutes) AS missed
FROM (VALUES ('arrival'), ('comment'), ('close')) i(item) CROSS JOIN range(1, 121) m(minutes) LEFT JOIN delays d ON d.item = i.item
GROUP BY ALL
