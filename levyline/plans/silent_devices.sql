-- input: conform_order_lines, conform_device_exports, device_schedule
-- A run starts on a silent day whose day before is not silent and ends on the first silent day whose next is not.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-10-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
silent AS (
  SELECT DISTINCT s.device_id, d FROM sched s JOIN days ON d BETWEEN s.valid_from AND s.valid_to
  EXCEPT SELECT device_id, txn_date FROM lines WHERE status_ok
),
starts AS (SELECT * FROM silent s WHERE NOT EXISTS (SELECT 1 FROM silent p WHERE p.device_id = s.device_id AND p.d = s.d - 1)),
ends AS (SELECT * FROM silent s WHERE NOT EXISTS (SELECT 1 FROM silent p WHERE p.device_id = s.device_id AND p.d = s.d + 1)),
runs AS (
  SELECT s.device_id, s.d AS gap_from, min(e.d) AS gap_to
  FROM starts s JOIN ends e ON e.device_id = s.device_id AND e.d >= s.d GROUP BY s.device_id, s.d
)
SELECT r.device_id, gap_from, gap_to, CAST(gap_to - gap_from + 1 AS INTEGER) AS days, count(x.source_file) AS vendor_lines,
  CAST(coalesce(sum(x.gross), 0) AS DECIMAL(18,2)) AS vendor_sales
FROM runs r LEFT JOIN exports x ON x.device_id = r.device_id AND x.local_date BETWEEN gap_from AND gap_to
WHERE gap_to - gap_from + 1 >= 3 GROUP BY r.device_id, gap_from, gap_to
