WITH d AS (SELECT DISTINCT * FROM uht WHERE unid IS NOT NULL AND status_at IS NOT NULL),
m AS (
  SELECT *, CASE WHEN lag(status_at) OVER (PARTITION BY unid ORDER BY status_at) IS NULL
                   OR date_diff('second', lag(status_at) OVER (PARTITION BY unid ORDER BY status_at), status_at) > 1800 THEN 1 ELSE 0 END AS new
  FROM d
),
n AS (SELECT *, sum(new) OVER (PARTITION BY unid ORDER BY status_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM m)
SELECT unid, min(status_at) AS session_start, max(status_at) AS session_end, CAST(count(*) AS BIGINT) AS status_rows,
       CAST(count(DISTINCT eid) AS BIGINT) AS incidents
FROM n GROUP BY unid, session
