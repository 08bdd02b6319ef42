SELECT esz, tycod, CAST(count(*) AS BIGINT) AS calls,
       count(*) / sum(count(*)) OVER (PARTITION BY esz) AS share
FROM lv GROUP BY esz, tycod
