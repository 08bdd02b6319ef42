WITH b AS (SELECT DISTINCT * FROM hb),
j AS (
  SELECT b.eid, b.num_1, b.ad_ts, b.xdts AS board_xdts, l.eid IS NOT NULL AS in_source,
         [CASE WHEN b.ag_id IS DISTINCT FROM l.ag_id THEN 'ag_id' END,
          CASE WHEN b.tycod IS DISTINCT FROM l.tycod THEN 'tycod' END,
          CASE WHEN b.sub_tycod IS DISTINCT FROM l.sub_tycod THEN 'sub_tycod' END,
          CASE WHEN b.udts IS DISTINCT FROM l.udts THEN 'udts' END,
          CASE WHEN b.xdts IS DISTINCT FROM l.xdts THEN 'xdts' END,
          CASE WHEN b.esz IS DISTINCT FROM l.esz THEN 'esz' END] AS diffs,
         l.xdts AS source_xdts
  FROM b LEFT JOIN lv l
    ON b.eid IS NOT DISTINCT FROM l.eid AND b.num_1 IS NOT DISTINCT FROM l.num_1 AND b.ad_ts IS NOT DISTINCT FROM l.ad_ts
)
SELECT eid, num_1, ad_ts, in_source,
       in_source AND board_xdts IS NULL AND source_xdts IS NOT NULL AS closed_in_source,
       CASE WHEN in_source THEN list_filter(diffs, lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
