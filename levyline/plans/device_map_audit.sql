-- input: device_schedule
WITH s AS (
  SELECT *, row_number() OVER (ORDER BY device_id, valid_from, valid_to, coalesce(jurisdiction_code, ''),
                               coalesce(zip, ''), coalesce(jurisdiction_name, '')) AS id
  FROM sched
)
SELECT 'overlap' AS finding, a.device_id AS subject,
  least(coalesce(a.jurisdiction_code, ''), coalesce(b.jurisdiction_code, '')) || ',' ||
  greatest(coalesce(a.jurisdiction_code, ''), coalesce(b.jurisdiction_code, '')) AS detail
FROM s a JOIN s b ON a.device_id = b.device_id AND a.id < b.id AND b.valid_from <= a.valid_to AND a.valid_from <= b.valid_to
  AND a.valid_from <= a.valid_to AND b.valid_from <= b.valid_to
UNION ALL
SELECT 'no_jurisdiction', device_id, zip FROM sched WHERE jurisdiction_code IS NULL
UNION ALL
SELECT 'zip_multi', zip, string_agg(DISTINCT jurisdiction_code, ',' ORDER BY jurisdiction_code)
FROM sched WHERE zip IS NOT NULL AND jurisdiction_code IS NOT NULL
GROUP BY zip HAVING count(DISTINCT jurisdiction_code) > 1
