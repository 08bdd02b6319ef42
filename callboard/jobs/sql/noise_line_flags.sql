SELECT eid, cdts, lin_grp, lin_ord, comm_key, comm, CAST(noise_pattern AS INTEGER) AS noise_pattern, kept FROM evk
