-- input: device_schedule
WITH z AS (
  SELECT zip, count(DISTINCT jurisdiction_code) AS n, max(jurisdiction_code) AS only_code
  FROM sched WHERE zip IS NOT NULL AND jurisdiction_code IS NOT NULL GROUP BY zip
)
SELECT s.device_id, s.zip, s.valid_from, s.valid_to,
  coalesce(s.jurisdiction_code, CASE WHEN z.n = 1 THEN z.only_code END) AS jurisdiction_code,
  coalesce(s.jurisdiction_code IS NULL AND z.n = 1, false) AS filled_from_zip
FROM sched s LEFT JOIN z ON z.zip = s.zip
