WITH d AS (SELECT tycod, date_diff('second', entered, closed) AS s FROM lv),
g AS (SELECT tycod, count(*) AS n, list_sort(list(s)) AS v FROM d WHERE s IS NOT NULL GROUP BY tycod)
SELECT tycod, CAST(n AS BIGINT) AS n, CAST(v[CAST(ceil(0.5 * n) AS BIGINT)] AS DOUBLE) AS p50,
       CAST(v[CAST(ceil(0.9 * n) AS BIGINT)] AS DOUBLE) AS p90, CAST(v[CAST(ceil(0.99 * n) AS BIGINT)] AS DOUBLE) AS p99
FROM g
