WITH g AS (
  SELECT eid, num_1, ag_id, unid, min(status_at) FILTER (WHERE unit_status = 'DP') AS dispatched_at,
         min(status_at) FILTER (WHERE unit_status = 'AR') AS arrived_at
  FROM uht WHERE unid IS NOT NULL AND status_at IS NOT NULL AND unit_status IN ('DP', 'AR')
  GROUP BY eid, num_1, ag_id, unid
)
SELECT *, date_diff('second', dispatched_at, arrived_at) AS response_s FROM g
