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
zones AS (SELECT DISTINCT eid, esz FROM ae)
SELECT z.esz, CAST(count(DISTINCT a.address) AS DOUBLE) AS addresses
FROM zones z JOIN addr a ON z.eid = a.eid WHERE a.address IS NOT NULL GROUP BY z.esz
