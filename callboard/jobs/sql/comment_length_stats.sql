SELECT eid, CAST(count(*) AS BIGINT) AS total_lines, CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept_lines,
       CAST(coalesce(length(string_agg(comm, ' ') FILTER (WHERE kept)), 0) AS BIGINT) AS joined_chars,
       coalesce(length(string_agg(comm, ' ') FILTER (WHERE kept)), 0) > 4000 AS over_cap,
       CAST(coalesce(max(length(comm)), 0) AS BIGINT) AS longest_line
FROM evk GROUP BY eid
