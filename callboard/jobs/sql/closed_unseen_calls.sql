WITH c AS (
  SELECT eid, num_1, ad_ts, closed,
         TIMESTAMP '2026-03-14 00:00:00'
           + to_seconds(CAST(floor((date_diff('second', TIMESTAMP '2026-03-14 00:00:00', entered) + 480) / 120) * 120 AS BIGINT))
           AS last_refresh_at
  FROM lv WHERE entered IS NOT NULL AND closed IS NOT NULL
)
SELECT eid, num_1, ad_ts, last_refresh_at, closed AS closed_at FROM c WHERE closed > last_refresh_at
