SELECT eid, substr(string_agg(comm, ' ' ORDER BY cdts ASC NULLS LAST, lin_grp ASC NULLS LAST, lin_ord ASC NULLS LAST, comm ASC NULLS LAST), 1, 60) AS digest,
       CAST(length(string_agg(comm, ' ' ORDER BY cdts ASC NULLS LAST, lin_grp ASC NULLS LAST, lin_ord ASC NULLS LAST, comm ASC NULLS LAST)) AS BIGINT) AS full_chars
FROM evk WHERE kept GROUP BY eid
