-- input: device_schedule
WITH b AS (
  SELECT device_id, valid_from AS d FROM sched
  UNION SELECT device_id, CAST(valid_to + INTERVAL 1 DAY AS DATE) FROM sched WHERE valid_to < DATE '9999-12-31'
),
seg AS (
  SELECT device_id, d AS segment_from,
    coalesce(CAST(lead(d) OVER (PARTITION BY device_id ORDER BY d) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS segment_to
  FROM b
)
SELECT g.device_id, g.segment_from, g.segment_to,
  CASE WHEN count(DISTINCT coalesce(s.jurisdiction_code, '~')) = 1 THEN max(s.jurisdiction_code) END AS jurisdiction_code
FROM seg g JOIN sched s ON s.device_id = g.device_id AND s.valid_from <= g.segment_from AND s.valid_to >= g.segment_to
GROUP BY g.device_id, g.segment_from, g.segment_to
