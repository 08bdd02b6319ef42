SELECT eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1, esz
FROM (SELECT DISTINCT * FROM ae)
QUALIFY row_number() OVER (
  PARTITION BY eid, num_1, ad_ts
  ORDER BY udts DESC NULLS LAST, ag_id DESC NULLS LAST, tycod DESC NULLS LAST, sub_tycod DESC NULLS LAST,
           xdts DESC NULLS LAST, esz DESC NULLS LAST) = 1
