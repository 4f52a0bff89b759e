-- input: component_fact, _retax, device_schedule
-- Lines of devices placed in several jurisdictions, retaxed at their latest placement's rates.
WITH moved AS (
  SELECT device_id FROM sched GROUP BY device_id HAVING count(DISTINCT jurisdiction_code) > 1
),
latest AS (
  SELECT s.device_id, CASE WHEN count(DISTINCT coalesce(s.jurisdiction_code, '~')) = 1 THEN max(s.jurisdiction_code) END AS latest_code
  FROM sched s JOIN (SELECT device_id, max(valid_from) AS mx FROM sched GROUP BY device_id) t
    ON t.device_id = s.device_id AND s.valid_from = t.mx
  GROUP BY s.device_id
),
l AS (SELECT f.*, x.latest_code FROM fact f JOIN moved USING (device_id) JOIN latest x USING (device_id)),
m AS (
  SELECT DISTINCT l.source_file, l.row_no, r.comp, r.rate
  FROM l JOIN rr r ON r.code = l.latest_code AND r.lo <= l.txn_date AND r.hi >= l.txn_date
),
bad AS (SELECT DISTINCT source_file, row_no FROM m GROUP BY source_file, row_no, comp HAVING count(*) > 1),
alt AS (
  SELECT l.source_file, l.row_no,
    round_even(sum(CASE WHEN l.taxability = 'Exempt' THEN 0 WHEN l.taxability = 'Local Only' AND m.comp = 'state' THEN 0
                        ELSE round_even(l.amount * m.rate, 4) END), 2) AS alt_tax
  FROM l JOIN m USING (source_file, row_no)
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.source_file = l.source_file AND b.row_no = l.row_no)
  GROUP BY l.source_file, l.row_no
)
SELECT l.device_id, l.jurisdiction_code, l.latest_code, count(*) AS lines, CAST(sum(l.tax_total) AS DECIMAL(18,2)) AS tax,
  CAST(sum(coalesce(a.alt_tax, 0)) AS DECIMAL(18,2)) AS alt_tax
FROM l LEFT JOIN alt a USING (source_file, row_no)
GROUP BY l.device_id, l.jurisdiction_code, l.latest_code
