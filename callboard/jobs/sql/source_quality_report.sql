SELECT 'agency_event' AS table_name, 'eid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE eid IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM agency_event
UNION ALL
SELECT 'agency_event' AS table_name, 'ag_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ag_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE ag_id = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(ag_id, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM agency_event
UNION ALL
SELECT 'agency_event' AS table_name, 'tycod' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tycod IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE tycod = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(tycod, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM agency_event
UNION ALL
SELECT 'agency_event' AS table_name, 'sub_tycod' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sub_tycod IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE sub_tycod = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(sub_tycod, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM agency_event
UNION ALL
SELECT 'agency_event' AS table_name, 'ad_ts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ad_ts IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE ad_ts = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(ad_ts, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(count(*) FILTER (WHERE ad_ts IS NOT NULL AND ad_ts <> '' AND (NOT regexp_full_match(substr(ad_ts, 1, 14), '[0-9]{14}') OR try_strptime(substr(ad_ts, 1, 14), '%Y%m%d%H%M%S') IS NULL)) AS BIGINT) AS unreadable_stamps
FROM agency_event
UNION ALL
SELECT 'agency_event' AS table_name, 'udts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE udts IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE udts = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(udts, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(count(*) FILTER (WHERE udts IS NOT NULL AND udts <> '' AND (NOT regexp_full_match(substr(udts, 1, 14), '[0-9]{14}') OR try_strptime(substr(udts, 1, 14), '%Y%m%d%H%M%S') IS NULL)) AS BIGINT) AS unreadable_stamps
FROM agency_event
UNION ALL
SELECT 'agency_event' AS table_name, 'xdts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE xdts IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE xdts = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(xdts, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(count(*) FILTER (WHERE xdts IS NOT NULL AND xdts <> '' AND (NOT regexp_full_match(substr(xdts, 1, 14), '[0-9]{14}') OR try_strptime(substr(xdts, 1, 14), '%Y%m%d%H%M%S') IS NULL)) AS BIGINT) AS unreadable_stamps
FROM agency_event
UNION ALL
SELECT 'agency_event' AS table_name, 'num_1' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE num_1 IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE num_1 = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(num_1, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM agency_event
UNION ALL
SELECT 'agency_event' AS table_name, 'esz' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE esz IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM agency_event
UNION ALL
SELECT 'common_event' AS table_name, 'eid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE eid IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM common_event
UNION ALL
SELECT 'common_event' AS table_name, 'estnum' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE estnum IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE estnum = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(estnum, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM common_event
UNION ALL
SELECT 'common_event' AS table_name, 'edirpre' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE edirpre IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE edirpre = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(edirpre, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM common_event
UNION ALL
SELECT 'common_event' AS table_name, 'efeanme' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE efeanme IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE efeanme = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(efeanme, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM common_event
UNION ALL
SELECT 'common_event' AS table_name, 'efeatyp' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE efeatyp IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE efeatyp = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(efeatyp, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM common_event
UNION ALL
SELECT 'common_event' AS table_name, 'xstreet1' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE xstreet1 IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE xstreet1 = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(xstreet1, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM common_event
UNION ALL
SELECT 'common_event' AS table_name, 'xstreet2' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE xstreet2 IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE xstreet2 = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(xstreet2, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM common_event
UNION ALL
SELECT 'evcom' AS table_name, 'eid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE eid IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM evcom
UNION ALL
SELECT 'evcom' AS table_name, 'cdts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cdts IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE cdts = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(cdts, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(count(*) FILTER (WHERE cdts IS NOT NULL AND cdts <> '' AND (NOT regexp_full_match(substr(cdts, 1, 14), '[0-9]{14}') OR try_strptime(substr(cdts, 1, 14), '%Y%m%d%H%M%S') IS NULL)) AS BIGINT) AS unreadable_stamps
FROM evcom
UNION ALL
SELECT 'evcom' AS table_name, 'lin_grp' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lin_grp IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM evcom
UNION ALL
SELECT 'evcom' AS table_name, 'lin_ord' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lin_ord IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM evcom
UNION ALL
SELECT 'evcom' AS table_name, 'comm_key' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE comm_key IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM evcom
UNION ALL
SELECT 'evcom' AS table_name, 'comm' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE comm IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE comm = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(comm, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM evcom
UNION ALL
SELECT 'un_hi' AS table_name, 'eid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE eid IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM un_hi
UNION ALL
SELECT 'un_hi' AS table_name, 'num_1' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE num_1 IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE num_1 = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(num_1, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM un_hi
UNION ALL
SELECT 'un_hi' AS table_name, 'ag_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ag_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE ag_id = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(ag_id, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM un_hi
UNION ALL
SELECT 'un_hi' AS table_name, 'unid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE unid IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE unid = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(unid, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM un_hi
UNION ALL
SELECT 'un_hi' AS table_name, 'unit_status' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE unit_status IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE unit_status = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(unit_status, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM un_hi
UNION ALL
SELECT 'un_hi' AS table_name, 'status_ts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE status_ts IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE status_ts = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(status_ts, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(count(*) FILTER (WHERE status_ts IS NOT NULL AND status_ts <> '' AND (NOT regexp_full_match(substr(status_ts, 1, 14), '[0-9]{14}') OR try_strptime(substr(status_ts, 1, 14), '%Y%m%d%H%M%S') IS NULL)) AS BIGINT) AS unreadable_stamps
FROM un_hi
UNION ALL
SELECT 'hot_board' AS table_name, 'eid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE eid IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'ag_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ag_id IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE ag_id = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(ag_id, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'tycod' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tycod IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE tycod = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(tycod, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'sub_tycod' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sub_tycod IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE sub_tycod = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(sub_tycod, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'ad_ts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ad_ts IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE ad_ts = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(ad_ts, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(count(*) FILTER (WHERE ad_ts IS NOT NULL AND ad_ts <> '' AND (NOT regexp_full_match(substr(ad_ts, 1, 14), '[0-9]{14}') OR try_strptime(substr(ad_ts, 1, 14), '%Y%m%d%H%M%S') IS NULL)) AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'udts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE udts IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE udts = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(udts, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(count(*) FILTER (WHERE udts IS NOT NULL AND udts <> '' AND (NOT regexp_full_match(substr(udts, 1, 14), '[0-9]{14}') OR try_strptime(substr(udts, 1, 14), '%Y%m%d%H%M%S') IS NULL)) AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'xdts' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE xdts IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE xdts = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(xdts, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(count(*) FILTER (WHERE xdts IS NOT NULL AND xdts <> '' AND (NOT regexp_full_match(substr(xdts, 1, 14), '[0-9]{14}') OR try_strptime(substr(xdts, 1, 14), '%Y%m%d%H%M%S') IS NULL)) AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'num_1' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE num_1 IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE num_1 = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(num_1, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'estnum' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE estnum IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE estnum = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(estnum, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'edirpre' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE edirpre IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE edirpre = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(edirpre, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'efeanme' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE efeanme IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE efeanme = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(efeanme, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'efeatyp' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE efeatyp IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE efeatyp = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(efeatyp, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'xstreet1' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE xstreet1 IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE xstreet1 = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(xstreet1, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'xstreet2' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE xstreet2 IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE xstreet2 = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(xstreet2, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'esz' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE esz IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'comments' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE comments IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE comments = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE regexp_matches(comments, '^\s|\s$')) AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
UNION ALL
SELECT 'hot_board' AS table_name, 'unit_count' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE unit_count IS NULL) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS empty_values,
       CAST(NULL AS BIGINT) AS padded_values,
       CAST(NULL AS BIGINT) AS unreadable_stamps
FROM hot_board
