WITH pats(pattern_id, pattern) AS (
  VALUES (1, '^[A-Z,/]{3,}(\s[A-Z]{2,})?(\s[A-Z]{2,})?:'), (2, '[A-Z,^0-9]{3,}/'), (3, 'END OF (K)?DOR RESPONSE'),
         (4, '-{3,}'), (5, '10-[0-9]{2} \*{2,}'), (6, 'LICENSE:'), (7, '\*{3,}'), (8, 'Field Event'),
         (9, '\*{2} Event held for [0-9]{2} minutes')
),
lines AS (SELECT row_number() OVER () AS rid, comm, noise_pattern FROM ev),
hits AS (
  SELECT l.rid, l.noise_pattern, p.pattern_id, coalesce(regexp_matches(l.comm, p.pattern), false) AS hit
  FROM lines l CROSS JOIN pats p
),
per_line AS (SELECT rid, sum(CAST(hit AS INTEGER)) AS n_hits FROM hits GROUP BY rid)
SELECT CAST(p.pattern_id AS INTEGER) AS pattern_id, p.pattern,
       CAST(count(*) FILTER (WHERE h.hit) AS BIGINT) AS matching_lines,
       CAST(count(*) FILTER (WHERE h.noise_pattern = h.pattern_id) AS BIGINT) AS first_match_lines,
       CAST(count(*) FILTER (WHERE h.hit AND n.n_hits = 1) AS BIGINT) AS only_match_lines
FROM pats p JOIN hits h ON h.pattern_id = p.pattern_id JOIN per_line n ON n.rid = h.rid
GROUP BY p.pattern_id, p.pattern
