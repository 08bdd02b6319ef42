SELECT unid, CAST(count(DISTINCT (eid, num_1, ag_id)) AS BIGINT) AS calls,
       CAST(count(DISTINCT (eid, num_1, ag_id)) FILTER (WHERE unit_status = 'AR') AS BIGINT) AS arrived_calls,
       CAST(count(*) AS BIGINT) AS status_rows, min(status_at) AS first_status_at, max(status_at) AS last_status_at
FROM uht WHERE unid IS NOT NULL GROUP BY unid
