WITH times AS (
  SELECT 'agency_event' AS table_name, entered AS at FROM aet
  UNION ALL SELECT 'evcom', written FROM evt
  UNION ALL SELECT 'un_hi', status_at FROM uht
),
rounds AS (
  SELECT round_at, table_name
  FROM generate_series(TIMESTAMP '2026-03-14 00:02:00', TIMESTAMP '2026-03-15 00:00:00', INTERVAL 120 SECOND) r(round_at),
       (VALUES ('agency_event'), ('evcom'), ('un_hi')) t(table_name)
),
heard AS (
  SELECT r.round_at, r.table_name, count(t.at) FILTER (t.at > r.round_at - INTERVAL 120 SECOND) AS new_rows, max(t.at) AS latest_at
  FROM rounds r LEFT JOIN times t ON t.table_name = r.table_name AND t.at <= r.round_at
  GROUP BY ALL
)
SELECT *, date_diff('second', latest_at, round_at) AS silent_s, COALESCE(date_diff('second', latest_at, round_at) > 480, TRUE) AS alarm
FROM heard
