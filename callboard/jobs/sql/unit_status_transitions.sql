WITH d AS (SELECT DISTINCT * FROM uht WHERE unid IS NOT NULL AND status_at IS NOT NULL),
s AS (
  SELECT lag(unit_status) OVER w AS from_status, unit_status AS to_status, row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY eid, num_1, ag_id, unid ORDER BY status_at, unit_status ASC NULLS LAST)
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM s WHERE rn > 1 GROUP BY 1, 2
