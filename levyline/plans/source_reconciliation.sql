-- input: conform_order_lines, conform_device_exports, duplicate_delivery_check
-- Equal lines of both sources are numbered; those with the same number pair.
WITH o AS (
  SELECT device_id, txn_date AS d, sku, amount,
    row_number() OVER (PARTITION BY device_id, txn_date, sku, amount) AS n
  FROM lines l WHERE status_ok AND NOT EXISTS (SELECT 1 FROM copies c WHERE c.file_b = l.source_file)
),
v AS (
  SELECT device_id, local_date AS d, sku, gross AS amount,
    row_number() OVER (PARTITION BY device_id, local_date, sku, gross) AS n
  FROM exports
),
b AS (
  SELECT coalesce(o.device_id, v.device_id) AS device_id, coalesce(o.d, v.d) AS sale_date,
    o.n IS NOT NULL AS in_o, v.n IS NOT NULL AS in_v, coalesce(o.amount, v.amount) AS amount
  FROM o FULL JOIN v ON coalesce(o.device_id, '~') = coalesce(v.device_id, '~') AND coalesce(o.sku, '~') = coalesce(v.sku, '~')
    AND coalesce(o.d, DATE '0001-01-01') = coalesce(v.d, DATE '0001-01-01') AND o.amount = v.amount AND o.n = v.n
)
SELECT device_id, sale_date, count(*) FILTER (in_o) AS order_lines, count(*) FILTER (in_v) AS vendor_lines,
  count(*) FILTER (in_o AND in_v) AS matched_lines,
  CAST(coalesce(sum(amount) FILTER (NOT in_v), 0) AS DECIMAL(18,2)) AS order_only_sales,
  CAST(coalesce(sum(amount) FILTER (NOT in_o), 0) AS DECIMAL(18,2)) AS vendor_only_sales
FROM b GROUP BY device_id, sale_date
