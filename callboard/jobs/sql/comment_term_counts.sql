WITH lines AS (SELECT row_number() OVER () AS rid, eid, lower(comm) AS text FROM evk WHERE kept),
terms AS (SELECT rid, eid, unnest(regexp_split_to_array(text, '[^\p{L}\p{N}]+')) AS term FROM lines)
SELECT term, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS lines,
       CAST(count(DISTINCT eid) AS BIGINT) AS incidents
FROM terms WHERE term <> '' GROUP BY term
