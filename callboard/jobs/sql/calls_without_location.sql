SELECT DISTINCT eid, num_1, ag_id, ad_ts FROM ae WHERE eid NOT IN (SELECT eid FROM ce)
