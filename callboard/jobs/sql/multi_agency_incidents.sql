WITH codes AS (SELECT eid, NULLIF(upper(trim(ag_id)), '') AS code, num_1 FROM ae)
SELECT eid, list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)) AS agencies,
       CAST(count(DISTINCT code) AS INTEGER) AS n_agencies, CAST(count(DISTINCT num_1) AS BIGINT) AS n_calls
FROM codes GROUP BY eid HAVING count(DISTINCT code) >= 2
