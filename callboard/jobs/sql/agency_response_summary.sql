WITH calls AS (SELECT DISTINCT eid, num_1, ag_id, ad_ts, entered FROM aet WHERE entered IS NOT NULL),
firsts AS (
  SELECT eid, num_1, ag_id, min(status_at) AS first_arrival_at FROM uht
  WHERE unit_status = 'AR' AND status_at IS NOT NULL GROUP BY eid, num_1, ag_id
),
cfa AS (
  SELECT c.ag_id, f.first_arrival_at, date_diff('second', c.entered, f.first_arrival_at) AS s
  FROM calls c LEFT JOIN firsts f ON c.eid = f.eid AND c.num_1 = f.num_1 AND c.ag_id = f.ag_id
)
SELECT ag_id, CAST(count(*) AS BIGINT) AS calls, CAST(count(first_arrival_at) AS BIGINT) AS arrived_calls,
       avg(s) AS mean_s, max(s) AS max_s
FROM cfa GROUP BY ag_id
