WITH d AS (SELECT DISTINCT * FROM ae),
g AS (
  SELECT eid, num_1, ad_ts, count(*) AS versions,
         count(DISTINCT ag_id) + max(CAST(ag_id IS NULL AS INTEGER)) AS n_ag,
         count(DISTINCT tycod) + max(CAST(tycod IS NULL AS INTEGER)) AS n_ty,
         count(DISTINCT sub_tycod) + max(CAST(sub_tycod IS NULL AS INTEGER)) AS n_sub,
         count(DISTINCT udts) + max(CAST(udts IS NULL AS INTEGER)) AS n_u,
         count(DISTINCT xdts) + max(CAST(xdts IS NULL AS INTEGER)) AS n_x,
         count(DISTINCT esz) + max(CAST(esz IS NULL AS INTEGER)) AS n_esz
  FROM d GROUP BY eid, num_1, ad_ts
)
SELECT eid, num_1, ad_ts, CAST(versions AS BIGINT) AS versions,
       list_filter([CASE WHEN n_ag > 1 THEN 'ag_id' END, CASE WHEN n_ty > 1 THEN 'tycod' END,
                    CASE WHEN n_sub > 1 THEN 'sub_tycod' END, CASE WHEN n_u > 1 THEN 'udts' END,
                    CASE WHEN n_x > 1 THEN 'xdts' END, CASE WHEN n_esz > 1 THEN 'esz' END],
                   lambda x: x IS NOT NULL) AS differing_columns
FROM g WHERE versions >= 2
