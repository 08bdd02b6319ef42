ae AS (
  SELECT eid, NULLIF(ag_id, '') AS ag_id, NULLIF(tycod, '') AS tycod, NULLIF(sub_tycod, '') AS sub_tycod,
         NULLIF(ad_ts, '') AS ad_ts, NULLIF(udts, '') AS udts, NULLIF(xdts, '') AS xdts,
         NULLIF(num_1, '') AS num_1, esz
  FROM agency_event
),
ce AS (
  SELECT eid, NULLIF(estnum, '') AS estnum, NULLIF(edirpre, '') AS edirpre, NULLIF(efeanme, '') AS efeanme,
         NULLIF(efeatyp, '') AS efeatyp, NULLIF(xstreet1, '') AS xstreet1, NULLIF(xstreet2, '') AS xstreet2
  FROM common_event
),
ev AS (
  SELECT eid, NULLIF(cdts, '') AS cdts, lin_grp, lin_ord, comm_key, NULLIF(comm, '') AS comm,
         CASE
           WHEN regexp_matches(NULLIF(comm, ''), '^[A-Z,/]{3,}(\s[A-Z]{2,})?(\s[A-Z]{2,})?:') THEN 1
           WHEN regexp_matches(NULLIF(comm, ''), '[A-Z,^0-9]{3,}/') THEN 2
           WHEN regexp_matches(NULLIF(comm, ''), 'END OF (K)?DOR RESPONSE') THEN 3
           WHEN regexp_matches(NULLIF(comm, ''), '-{3,}') THEN 4
           WHEN regexp_matches(NULLIF(comm, ''), '10-[0-9]{2} \*{2,}') THEN 5
           WHEN regexp_matches(NULLIF(comm, ''), 'LICENSE:') THEN 6
           WHEN regexp_matches(NULLIF(comm, ''), '\*{3,}') THEN 7
           WHEN regexp_matches(NULLIF(comm, ''), 'Field Event') THEN 8
           WHEN regexp_matches(NULLIF(comm, ''), '\*{2} Event held for [0-9]{2} minutes') THEN 9
         END AS noise_pattern
  FROM evcom
),
evk AS (
  SELECT *, (comm_key = 0 AND comm IS NOT NULL AND noise_pattern IS NULL) IS TRUE AS kept FROM ev
),
uh AS (
  SELECT eid, NULLIF(num_1, '') AS num_1, NULLIF(ag_id, '') AS ag_id, NULLIF(unid, '') AS unid,
         NULLIF(unit_status, '') AS unit_status, NULLIF(status_ts, '') AS status_ts
  FROM un_hi
),
hb AS (
  SELECT eid, NULLIF(ag_id, '') AS ag_id, NULLIF(tycod, '') AS tycod, NULLIF(sub_tycod, '') AS sub_tycod,
         NULLIF(ad_ts, '') AS ad_ts, NULLIF(udts, '') AS udts, NULLIF(xdts, '') AS xdts,
         NULLIF(num_1, '') AS num_1, NULLIF(estnum, '') AS estnum, NULLIF(edirpre, '') AS edirpre,
         NULLIF(efeanme, '') AS efeanme, NULLIF(efeatyp, '') AS efeatyp, NULLIF(xstreet1, '') AS xstreet1,
         NULLIF(xstreet2, '') AS xstreet2, esz, NULLIF(comments, '') AS comments, unit_count
  FROM hot_board
),
aet AS (
  SELECT *, CASE WHEN regexp_full_match(substr(ad_ts, 1, 14), '[0-9]{14}') THEN try_strptime(substr(ad_ts, 1, 14), '%Y%m%d%H%M%S') END AS entered, CASE WHEN regexp_full_match(substr(udts, 1, 14), '[0-9]{14}') THEN try_strptime(substr(udts, 1, 14), '%Y%m%d%H%M%S') END AS updated, CASE WHEN regexp_full_match(substr(xdts, 1, 14), '[0-9]{14}') THEN try_strptime(substr(xdts, 1, 14), '%Y%m%d%H%M%S') END AS closed FROM ae
),
lv AS (
  SELECT * FROM (SELECT DISTINCT * FROM aet)
  QUALIFY row_number() OVER (
    PARTITION BY eid, num_1, ad_ts
    ORDER BY udts DESC NULLS LAST, ag_id DESC NULLS LAST, tycod DESC NULLS LAST, sub_tycod DESC NULLS LAST,
             xdts DESC NULLS LAST, esz DESC NULLS LAST) = 1
),
evt AS (
  SELECT *, CASE WHEN regexp_full_match(substr(cdts, 1, 14), '[0-9]{14}') THEN try_strptime(substr(cdts, 1, 14), '%Y%m%d%H%M%S') END AS written FROM evk
),
uht AS (
  SELECT *, CASE WHEN regexp_full_match(substr(status_ts, 1, 14), '[0-9]{14}') THEN try_strptime(substr(status_ts, 1, 14), '%Y%m%d%H%M%S') END AS status_at FROM uh
),
