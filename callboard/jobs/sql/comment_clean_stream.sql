SELECT eid, cdts, lin_grp, lin_ord, comm FROM evk WHERE kept
