WITH tr AS (
  SELECT DISTINCT trigger_id, subscriber_id, NULLIF(upper(regexp_replace(address, '^\s+|\s+$', '', 'g')), '') AS address,
         NULLIF(tycod, '') AS tycod, NULLIF(sub_tycod, '') AS sub_tycod, min_units
  FROM triggers
),
asking AS (
  SELECT *, row_number() OVER () AS id FROM tr
  WHERE COALESCE(address, tycod, sub_tycod, CAST(min_units AS VARCHAR)) IS NOT NULL
),
covers AS (
  SELECT a.id AS id, a.trigger_id AS trigger_id, b.id AS covered
  FROM asking a JOIN asking b ON a.subscriber_id = b.subscriber_id AND a.id <> b.id
   AND (a.address IS NULL OR a.address = b.address) AND (a.tycod IS NULL OR a.tycod = b.tycod)
   AND (a.sub_tycod IS NULL OR a.sub_tycod = b.sub_tycod) AND (a.min_units IS NULL OR a.min_units <= b.min_units)
  WHERE a.trigger_id < b.trigger_id OR a.address IS DISTINCT FROM b.address OR a.tycod IS DISTINCT FROM b.tycod
     OR a.sub_tycod IS DISTINCT FROM b.sub_tycod OR a.min_units IS DISTINCT FROM b.min_units
)
SELECT t.trigger_id, t.subscriber_id, t.address, t.tycod, t.sub_tycod, t.min_units, min(c.trigger_id) AS covered_by
FROM asking t JOIN covers c ON c.covered = t.id
WHERE c.id NOT IN (SELECT covered FROM covers)
GROUP BY ALL
