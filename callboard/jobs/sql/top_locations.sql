WITH parts AS (
  SELECT eid,
         NULLIF(upper(regexp_replace(estnum, '^\s+|\s+$', '', 'g')), '') AS p1,
         NULLIF(upper(regexp_replace(edirpre, '^\s+|\s+$', '', 'g')), '') AS p2,
         NULLIF(upper(regexp_replace(efeanme, '^\s+|\s+$', '', 'g')), '') AS p3,
         NULLIF(upper(regexp_replace(efeatyp, '^\s+|\s+$', '', 'g')), '') AS p4
  FROM ce
),
addr AS (
  SELECT DISTINCT eid, NULLIF(concat_ws(' ', p1, p2, p3, p4), '') AS address FROM parts
),
counts AS (SELECT address, CAST(count(DISTINCT eid) AS BIGINT) AS incidents FROM addr WHERE address IS NOT NULL GROUP BY address)
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, address ASC) AS INTEGER) AS rank, address, incidents
FROM counts QUALIFY rank <= 20
