SELECT eid, num_1, ad_ts, entered AS entered_at, updated AS updated_at, closed AS closed_at,
       CASE WHEN entered IS NOT NULL AND length(ad_ts) > 14 THEN substr(ad_ts, 15) END AS ad_suffix,
       entered IS NOT NULL AS readable
FROM aet
