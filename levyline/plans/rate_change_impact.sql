-- input: component_fact, _retax
-- Lines from 2025-07-01 on, retaxed at the rates in force on 2025-06-30.
WITH l AS (SELECT * FROM fact WHERE txn_date >= DATE '2025-07-01'),
m AS (
  SELECT DISTINCT l.source_file, l.row_no, r.comp, r.rate
  FROM l JOIN rr r ON r.code = l.jurisdiction_code AND r.lo <= DATE '2025-06-30' AND r.hi >= DATE '2025-06-30'
),
bad AS (SELECT DISTINCT source_file, row_no FROM m GROUP BY source_file, row_no, comp HAVING count(*) > 1),
old AS (
  SELECT l.source_file, l.row_no,
    round_even(sum(CASE WHEN l.taxability = 'Exempt' THEN 0 WHEN l.taxability = 'Local Only' AND m.comp = 'state' THEN 0
                        ELSE round_even(l.amount * m.rate, 4) END), 2) AS old_tax
  FROM l JOIN m USING (source_file, row_no)
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.source_file = l.source_file AND b.row_no = l.row_no)
  GROUP BY l.source_file, l.row_no
)
SELECT l.jurisdiction_code, count(*) AS lines, CAST(sum(l.tax_total) AS DECIMAL(18,2)) AS actual_tax,
  CAST(sum(coalesce(o.old_tax, 0)) AS DECIMAL(18,2)) AS old_rates_tax,
  CAST(sum(l.tax_total) - sum(coalesce(o.old_tax, 0)) AS DECIMAL(18,2)) AS delta
FROM l LEFT JOIN old o USING (source_file, row_no)
GROUP BY l.jurisdiction_code
