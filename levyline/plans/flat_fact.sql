-- input: conform_order_lines
WITH tc AS (
  SELECT DISTINCT nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku, nullif(trim(class, E' \t\n\r' || chr(160)), '') AS class,
         assumed_taxability AS label
  FROM sku_tax_class
),
tc1 AS (
  SELECT sku, CASE WHEN count(*) = 1 THEN min(class) END AS class, CASE WHEN count(*) = 1 THEN min(label) END AS label
  FROM tc WHERE sku IS NOT NULL GROUP BY sku
),
open_rows AS (
  SELECT DISTINCT nullif(trim(device_id, E' \t\n\r' || chr(160)), '') AS device_id, nullif(trim(jurisdiction_code, E' \t\n\r' || chr(160)), '') AS code
  FROM machine_map WHERE effective_to IS NULL
),
dev AS (
  SELECT device_id, CASE WHEN count(DISTINCT coalesce(code, '~')) = 1 THEN max(code) END AS code
  FROM open_rows WHERE device_id IS NOT NULL GROUP BY device_id
),
rr AS (
  SELECT DISTINCT trim(jurisdiction_code, E' \t\n\r' || chr(160)) AS code, lower(trim(component, E' \t\n\r' || chr(160))) AS comp, rate,
         rate_effective_from, rate_effective_to
  FROM jurisdiction_rates WHERE rate_effective_from <= DATE '2025-12-31' AND rate_effective_to >= DATE '2025-12-31'
),
card AS (SELECT code, sum(rate) AS total FROM rr GROUP BY code),
x AS (
  SELECT l.source_file, l.row_no, l.txn_date, l.device_id, l.sku, l.amount, t.class,
    CASE WHEN lower(coalesce(t.label, '')) LIKE '%local%' AND lower(coalesce(t.label, '')) LIKE '%only%' THEN 'Local Only'
         WHEN lower(coalesce(t.label, '')) LIKE '%exempt%' THEN 'Exempt' ELSE 'Taxable' END AS taxability,
    d.code AS jurisdiction_code,
    CAST(coalesce(c.total, 0) AS DECIMAL(9,6)) AS total_rate
  FROM lines l LEFT JOIN tc1 t ON t.sku = l.sku LEFT JOIN dev d ON d.device_id = l.device_id
  LEFT JOIN card c ON c.code = d.code
  WHERE l.status_ok
),
y AS (
  SELECT *, CAST(CASE taxability WHEN 'Taxable' THEN total_rate
                   WHEN 'Local Only' THEN greatest(CAST(0 AS DECIMAL(9,6)), total_rate - 0.029) ELSE 0 END AS DECIMAL(9,6)) AS effective_rate
  FROM x
)
SELECT source_file, row_no, txn_date, device_id, sku, amount, class, taxability, jurisdiction_code, total_rate,
  effective_rate, CAST(round_even(amount * effective_rate, 2) AS DECIMAL(18,2)) AS line_tax
FROM y
