SELECT * FROM ae WHERE ad_ts > '20260314115200'
