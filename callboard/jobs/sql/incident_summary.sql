WITH calls AS (
  SELECT eid, CAST(count(DISTINCT num_1) AS BIGINT) AS n_calls, min(entered) AS first_entry, max(closed) AS last_close
  FROM aet GROUP BY eid
),
com AS (
  SELECT eid, CAST(count(*) AS BIGINT) AS comment_lines, CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept_lines
  FROM evk GROUP BY eid
),
arr AS (
  SELECT eid, CAST(count(DISTINCT unid) AS BIGINT) AS arrived_units FROM uh WHERE unit_status = 'AR' GROUP BY eid
)
SELECT c.eid, c.n_calls, c.first_entry, c.last_close, c.eid IN (SELECT eid FROM ce) AS has_location,
       coalesce(m.comment_lines, 0) AS comment_lines, coalesce(m.kept_lines, 0) AS kept_lines,
       coalesce(a.arrived_units, 0) AS arrived_units
FROM calls c LEFT JOIN com m ON c.eid = m.eid LEFT JOIN arr a ON c.eid = a.eid
