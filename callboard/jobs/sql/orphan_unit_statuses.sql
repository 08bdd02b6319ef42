SELECT u.eid, u.num_1, u.ag_id, u.unid, u.unit_status, u.status_ts FROM uh u
WHERE NOT EXISTS (SELECT 1 FROM ae a WHERE a.eid = u.eid AND a.num_1 = u.num_1 AND a.ag_id = u.ag_id)
