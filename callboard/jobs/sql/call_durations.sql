SELECT eid, num_1, ad_ts, ag_id, tycod, date_diff('second', entered, closed) AS duration_s FROM lv
