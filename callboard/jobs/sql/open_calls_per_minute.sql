WITH m AS (SELECT TIMESTAMP '2026-03-14 00:00:00' + to_minutes(i) AS minute FROM range(1440) t(i)),
c AS (SELECT entered, closed FROM lv WHERE entered IS NOT NULL)
SELECT m.minute, CAST(count(c.entered) AS BIGINT) AS open_calls
FROM m LEFT JOIN c ON c.entered <= m.minute AND (c.closed IS NULL OR c.closed > m.minute)
GROUP BY m.minute
