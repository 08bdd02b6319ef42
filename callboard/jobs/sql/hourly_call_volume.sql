SELECT date_trunc('hour', entered) AS hour, ag_id, tycod, CAST(count(*) AS BIGINT) AS calls
FROM lv WHERE entered IS NOT NULL GROUP BY 1, 2, 3
