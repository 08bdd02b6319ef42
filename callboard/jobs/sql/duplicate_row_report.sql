SELECT 'agency_event' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies, CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_groups
FROM (SELECT count(*) AS c FROM agency_event GROUP BY eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1, esz)
UNION ALL
SELECT 'common_event' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies, CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_groups
FROM (SELECT count(*) AS c FROM common_event GROUP BY eid, estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2)
UNION ALL
SELECT 'evcom' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies, CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_groups
FROM (SELECT count(*) AS c FROM evcom GROUP BY eid, cdts, lin_grp, lin_ord, comm_key, comm)
UNION ALL
SELECT 'un_hi' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies, CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_groups
FROM (SELECT count(*) AS c FROM un_hi GROUP BY eid, num_1, ag_id, unid, unit_status, status_ts)
UNION ALL
SELECT 'hot_board' AS table_name, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies, CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_groups
FROM (SELECT count(*) AS c FROM hot_board GROUP BY eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1, estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz, comments, unit_count)
