WITH calls AS (SELECT DISTINCT eid, num_1, ag_id, ad_ts, entered FROM aet WHERE entered IS NOT NULL),
firsts AS (
  SELECT eid, num_1, ag_id, min(status_at) AS first_arrival_at FROM uht
  WHERE unit_status = 'AR' AND status_at IS NOT NULL GROUP BY eid, num_1, ag_id
),
s AS (
  SELECT c.ag_id, date_diff('second', c.entered, f.first_arrival_at) AS s
  FROM calls c JOIN firsts f ON c.eid = f.eid AND c.num_1 = f.num_1 AND c.ag_id = f.ag_id
),
g AS (SELECT ag_id, count(*) AS n, list_sort(list(s)) AS v FROM s GROUP BY ag_id)
SELECT ag_id, CAST(n AS BIGINT) AS n, CAST(v[CAST(ceil(0.5 * n) AS BIGINT)] AS DOUBLE) AS p50,
       CAST(v[CAST(ceil(0.9 * n) AS BIGINT)] AS DOUBLE) AS p90
FROM g
