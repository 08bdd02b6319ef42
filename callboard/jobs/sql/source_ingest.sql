SELECT 'agency_event' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(entered) AS BIGINT) AS rows_written, CAST(count(*) - count(entered) AS BIGINT) AS rows_quarantined
FROM aet
UNION ALL
SELECT 'common_event', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM ce
UNION ALL
SELECT 'evcom', CAST(count(*) AS BIGINT), CAST(count(written) AS BIGINT), CAST(count(*) - count(written) AS BIGINT) FROM evt
UNION ALL
SELECT 'un_hi', CAST(count(*) AS BIGINT), CAST(count(status_at) AS BIGINT), CAST(count(*) - count(status_at) AS BIGINT) FROM uht
