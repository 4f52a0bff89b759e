-- Line-level component tax of paid order lines, written independently of the
-- Spark job: lines are joined to raw placement and rate rows and folded back
-- per line with GROUP BY instead of date segments.
WITH raw AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM order_details
),
lines AS (
  SELECT source_file, row_no,
    CASE WHEN regexp_full_match(trim(txn_date, E' \t\n\r' || chr(160)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(trim(txn_date, E' \t\n\r' || chr(160)), '%Y-%m-%d')::DATE
         WHEN regexp_full_match(trim(txn_date, E' \t\n\r' || chr(160)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(trim(txn_date, E' \t\n\r' || chr(160)), '%Y-%m-%d %H:%M:%S')::DATE
         WHEN regexp_full_match(trim(txn_date, E' \t\n\r' || chr(160)), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN try_strptime(trim(txn_date, E' \t\n\r' || chr(160)), '%m/%d/%Y')::DATE
    END AS txn_date,
    nullif(trim(device_number, E' \t\n\r' || chr(160)), '') AS device_id,
    nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku,
    CASE WHEN regexp_full_match(trim(net_sales, E' \t\n\r' || chr(160)), '-?[0-9]+(\.[0-9]{1,2})?')
         THEN CAST(trim(net_sales, E' \t\n\r' || chr(160)) AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS amount
  FROM raw
  WHERE upper(trim(txn_status, E' \t\n\r' || chr(160))) IN ('PAID', 'APPROVED', 'SUCCESSFUL CHARGE')
),
tc AS (
  SELECT DISTINCT nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku,
         nullif(trim(class, E' \t\n\r' || chr(160)), '') AS class, assumed_taxability AS label
  FROM sku_tax_class
),
tc1 AS (
  SELECT sku, CASE WHEN count(*) = 1 THEN min(class) END AS class,
         CASE WHEN count(*) = 1 THEN min(label) END AS label
  FROM tc WHERE sku IS NOT NULL GROUP BY sku
),
mm AS (
  SELECT DISTINCT nullif(trim(device_id, E' \t\n\r' || chr(160)), '') AS device_id,
         nullif(trim(jurisdiction_code, E' \t\n\r' || chr(160)), '') AS code,
         coalesce(effective_from, DATE '0001-01-01') AS lo, coalesce(effective_to, DATE '9999-12-31') AS hi
  FROM machine_map
),
lj AS (
  SELECT l.source_file, l.row_no,
         CASE WHEN count(DISTINCT coalesce(m.code, '~')) = 1 THEN max(m.code) END AS code
  FROM lines l JOIN mm m ON m.device_id = l.device_id AND l.txn_date BETWEEN m.lo AND m.hi
  GROUP BY l.source_file, l.row_no
),
base AS (
  SELECT l.*, t.class,
    CASE WHEN lower(coalesce(t.label, '')) LIKE '%local%' AND lower(coalesce(t.label, '')) LIKE '%only%' THEN 'Local Only'
         WHEN lower(coalesce(t.label, '')) LIKE '%exempt%' THEN 'Exempt' ELSE 'Taxable' END AS taxability,
    j.code AS jurisdiction_code
  FROM lines l LEFT JOIN tc1 t ON t.sku = l.sku LEFT JOIN lj j USING (source_file, row_no)
),
rr AS (
  SELECT DISTINCT trim(jurisdiction_code, E' \t\n\r' || chr(160)) AS code,
         lower(trim(component, E' \t\n\r' || chr(160))) AS comp, rate, rate_effective_from AS lo, rate_effective_to AS hi
  FROM jurisdiction_rates
),
lr AS (
  SELECT b.source_file, b.row_no, r.comp, r.rate,
         count(DISTINCT r.rate) OVER (PARTITION BY b.source_file, b.row_no, r.comp) AS n_rates
  FROM base b JOIN rr r ON r.code = b.jurisdiction_code AND b.txn_date >= r.lo AND b.txn_date <= r.hi
),
lr1 AS (SELECT DISTINCT source_file, row_no, comp, rate, n_rates FROM lr),
bad AS (SELECT DISTINCT source_file, row_no FROM lr1 WHERE n_rates > 1),
comp AS (
  SELECT b.source_file, b.row_no, r.comp,
    CASE WHEN b.taxability = 'Exempt' THEN CAST(0 AS DECIMAL(18,4))
         WHEN b.taxability = 'Local Only' AND r.comp = 'state' THEN CAST(0 AS DECIMAL(18,4))
         ELSE round_even(b.amount * r.rate, 4) END AS tax4
  FROM base b JOIN lr1 r USING (source_file, row_no)
  WHERE NOT EXISTS (SELECT 1 FROM bad x WHERE x.source_file = b.source_file AND x.row_no = b.row_no)
),
agg AS (
  SELECT source_file, row_no, count(*) AS n,
    round_even(sum(tax4), 2) AS tax_total,
    round_even(sum(CASE WHEN comp = 'state' THEN tax4 ELSE 0 END), 2) AS tax_state,
    round_even(sum(CASE WHEN comp = 'county' THEN tax4 ELSE 0 END), 2) AS tax_county,
    round_even(sum(CASE WHEN comp = 'city' THEN tax4 ELSE 0 END), 2) AS tax_city,
    round_even(sum(CASE WHEN comp = 'rtd' THEN tax4 ELSE 0 END), 2) AS tax_rtd,
    round_even(sum(CASE WHEN comp = 'special' THEN tax4 ELSE 0 END), 2) AS tax_special,
    round_even(sum(CASE WHEN comp = 'local' THEN tax4 ELSE 0 END), 2) AS tax_local
  FROM comp GROUP BY source_file, row_no
)
SELECT b.source_file, b.row_no, b.txn_date,
  CASE WHEN b.txn_date IS NOT NULL THEN CAST(year(b.txn_date) AS VARCHAR) || '_Q' || CAST(quarter(b.txn_date) AS VARCHAR) END AS filing_period,
  b.device_id, b.sku, b.amount, b.class, b.taxability, b.jurisdiction_code,
  CAST(coalesce(a.tax_state, 0) AS DECIMAL(18,2)) AS tax_state,
  CAST(coalesce(a.tax_county, 0) AS DECIMAL(18,2)) AS tax_county,
  CAST(coalesce(a.tax_city, 0) AS DECIMAL(18,2)) AS tax_city,
  CAST(coalesce(a.tax_rtd, 0) AS DECIMAL(18,2)) AS tax_rtd,
  CAST(coalesce(a.tax_special, 0) AS DECIMAL(18,2)) AS tax_special,
  CAST(coalesce(a.tax_local, 0) AS DECIMAL(18,2)) AS tax_local,
  CAST(coalesce(a.tax_total, 0) AS DECIMAL(18,2)) AS tax_total,
  CAST(coalesce(a.tax_total, 0) - coalesce(a.tax_state, 0) - coalesce(a.tax_county, 0) - coalesce(a.tax_city, 0)
       - coalesce(a.tax_rtd, 0) - coalesce(a.tax_special, 0) - coalesce(a.tax_local, 0) AS DECIMAL(18,2)) AS rounding_adj,
  b.class IS NULL AS no_class,
  b.jurisdiction_code IS NULL AS no_jurisdiction,
  b.jurisdiction_code IS NOT NULL AND a.n IS NULL AS no_rate
FROM base b LEFT JOIN agg a USING (source_file, row_no)
