WITH c AS (SELECT DISTINCT eid, num_1, ad_ts, tycod FROM ae WHERE tycod IS NOT NULL),
g AS (SELECT tycod, count(*) AS calls FROM c GROUP BY tycod)
SELECT tycod, CAST(calls AS DOUBLE) AS calls FROM g WHERE calls >= (SELECT count(*) FROM c) * 0.01
