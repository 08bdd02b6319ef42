WITH entries AS (
  SELECT eid, entered AS "at", 0 AS place, 'entered' AS kind, NULL::INT AS lin_grp, NULL::INT AS lin_ord, ag_id, num_1, NULL AS unid, tycod AS detail
  FROM lv
  UNION ALL
  SELECT eid, closed, 3, 'closed', NULL, NULL, ag_id, num_1, NULL, tycod FROM lv WHERE xdts IS NOT NULL
  UNION ALL
  SELECT eid, written, 1, 'comment', lin_grp, lin_ord, NULL, NULL, NULL, comm FROM (SELECT DISTINCT * FROM evt WHERE kept)
  UNION ALL
  SELECT eid, status_at, 2, 'status', NULL, NULL, ag_id, num_1, unid, unit_status FROM (SELECT DISTINCT * FROM uht)
)
SELECT eid, row_number() OVER (PARTITION BY eid ORDER BY "at" NULLS LAST, place, lin_grp NULLS LAST, lin_ord NULLS LAST,
         ag_id NULLS LAST, num_1 NULLS LAST, unid NULLS LAST, detail NULLS LAST) AS seq, "at", kind, ag_id, num_1, unid, detail
FROM entries
