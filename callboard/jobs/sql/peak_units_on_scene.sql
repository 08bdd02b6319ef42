WITH t AS (SELECT * FROM uht WHERE unid IS NOT NULL AND status_at IS NOT NULL),
spans AS (
  SELECT a.eid, a.unid, a.on_at,
         (SELECT min(c.status_at) FROM t c WHERE c.eid = a.eid AND c.unid = a.unid AND c.unit_status = 'CL' AND c.status_at > a.on_at) AS off_at
  FROM (SELECT eid, unid, min(status_at) AS on_at FROM t WHERE unit_status = 'AR' GROUP BY eid, unid) a
),
instants AS (SELECT DISTINCT eid, on_at AS status_at FROM spans),
levels AS (
  SELECT i.eid, i.status_at, count(*) AS n FROM instants i JOIN spans s
    ON s.eid = i.eid AND s.on_at <= i.status_at AND (s.off_at IS NULL OR s.off_at > i.status_at)
  GROUP BY i.eid, i.status_at
)
SELECT eid, CAST(max(n) AS BIGINT) AS peak_units, arg_min(status_at, (-n, status_at)) AS peak_at FROM levels GROUP BY eid
