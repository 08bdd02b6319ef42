WITH parts AS (
  SELECT eid,
         NULLIF(upper(regexp_replace(estnum, '^\s+|\s+$', '', 'g')), '') AS p1,
         NULLIF(upper(regexp_replace(edirpre, '^\s+|\s+$', '', 'g')), '') AS p2,
         NULLIF(upper(regexp_replace(efeanme, '^\s+|\s+$', '', 'g')), '') AS p3,
         NULLIF(upper(regexp_replace(efeatyp, '^\s+|\s+$', '', 'g')), '') AS p4,
         NULLIF(upper(regexp_replace(xstreet1, '^\s+|\s+$', '', 'g')), '') AS x1,
         NULLIF(upper(regexp_replace(xstreet2, '^\s+|\s+$', '', 'g')), '') AS x2
  FROM ce
)
SELECT DISTINCT eid, NULLIF(concat_ws(' ', p1, p2, p3, p4), '') AS address, NULLIF(concat_ws(' & ', x1, x2), '') AS "cross"
FROM parts
