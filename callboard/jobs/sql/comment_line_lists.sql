SELECT eid, list(comm ORDER BY cdts ASC NULLS LAST, lin_grp ASC NULLS LAST, lin_ord ASC NULLS LAST, comm ASC NULLS LAST) AS lines, CAST(count(*) AS BIGINT) AS n_lines
FROM evk WHERE kept GROUP BY eid
