SELECT eid, cdts, lin_grp, lin_ord, comm_key, comm FROM ev WHERE eid NOT IN (SELECT eid FROM ae)
