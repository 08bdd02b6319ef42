WITH g AS (
  SELECT eid, num_1, ag_id, unid, min(status_at) FILTER (WHERE unit_status = 'AR') AS first_ar,
         min(status_at) FILTER (WHERE unit_status = 'DP') AS first_dp,
         count(DISTINCT status_at) FILTER (WHERE unit_status = 'AR') AS ar_times
  FROM uht WHERE unid IS NOT NULL AND status_at IS NOT NULL GROUP BY eid, num_1, ag_id, unid
)
SELECT eid, num_1, ag_id, unid, 'AR_NO_DP' AS anomaly FROM g WHERE first_ar IS NOT NULL AND first_dp IS NULL
UNION ALL
SELECT eid, num_1, ag_id, unid, 'AR_BEFORE_DP' FROM g WHERE first_ar < first_dp
UNION ALL
SELECT eid, num_1, ag_id, unid, 'REPEAT_AR' FROM g WHERE ar_times >= 2
