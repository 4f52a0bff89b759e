-- input: conform_device_exports
-- Vendor lines: taxability decision, placement and rates on the local sale date, exemptions and backed-out tax.
WITH raw AS (SELECT DISTINCT ON (source_file, row_no) source_file, row_no, description FROM device_exports),
tc AS (
  SELECT DISTINCT nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku, nullif(trim(class, E' \t\n\r' || chr(160)), '') AS class,
         assumed_taxability AS label
  FROM sku_tax_class
),
tc1 AS (
  SELECT sku, CASE WHEN count(*) = 1 THEN min(class) END AS class, CASE WHEN count(*) = 1 THEN min(label) END AS label
  FROM tc WHERE sku IS NOT NULL GROUP BY sku
),
e AS (
  SELECT x.*, raw.description, t.class, t.label
  FROM exports x JOIN raw USING (source_file, row_no) LEFT JOIN tc1 t ON t.sku = x.sku
),
rules AS (
  SELECT priority, lower(nullif(trim(class, E' \t\n\r' || chr(160)), '')) AS rc,
    lower(nullif(trim(keyword, E' \t\n\r' || chr(160)), '')) AS kw, taxability, rule_code
  FROM product_rules
),
prod AS (SELECT DISTINCT class, description FROM e),
best AS (
  SELECT p.class, p.description, r.taxability AS rule_tax,
    row_number() OVER (PARTITION BY p.class, p.description ORDER BY r.priority, r.rule_code, r.taxability) AS rk
  FROM prod p JOIN rules r ON (r.rc IS NULL OR r.rc = lower(p.class))
   AND (r.kw IS NULL OR coalesce(contains(lower(p.description), r.kw), false))
),
d AS (
  SELECT e.*, b.rule_tax,
    CASE WHEN e.label IS NOT NULL THEN e.label WHEN b.rule_tax IS NOT NULL THEN b.rule_tax END AS decided,
    CASE WHEN e.label IS NOT NULL THEN 'sku_class' WHEN b.rule_tax IS NOT NULL THEN 'product_rule' ELSE 'default' END AS decision_path
  FROM e LEFT JOIN best b ON b.class IS NOT DISTINCT FROM e.class AND b.description IS NOT DISTINCT FROM e.description AND b.rk = 1
),
d2 AS (
  SELECT *,
    CASE WHEN lower(coalesce(decided, '')) LIKE '%local%' AND lower(coalesce(decided, '')) LIKE '%only%' THEN 'Local Only'
         WHEN lower(coalesce(decided, '')) LIKE '%exempt%' THEN 'Exempt' ELSE 'Taxable' END AS taxability_final
  FROM d
),
mm AS (
  SELECT DISTINCT nullif(trim(device_id, E' \t\n\r' || chr(160)), '') AS device_id,
         nullif(trim(jurisdiction_code, E' \t\n\r' || chr(160)), '') AS code,
         coalesce(effective_from, DATE '0001-01-01') AS lo, coalesce(effective_to, DATE '9999-12-31') AS hi
  FROM machine_map
),
lj AS (
  SELECT x.source_file, x.row_no, CASE WHEN count(DISTINCT coalesce(m.code, '~')) = 1 THEN max(m.code) END AS code
  FROM d2 x JOIN mm m ON m.device_id = x.device_id AND x.local_date BETWEEN m.lo AND m.hi
  GROUP BY x.source_file, x.row_no
),
rr AS (
  SELECT DISTINCT trim(jurisdiction_code, E' \t\n\r' || chr(160)) AS code, lower(trim(component, E' \t\n\r' || chr(160))) AS comp,
         CAST(rate AS DECIMAL(9,6)) AS rate, rate_effective_from AS lo, rate_effective_to AS hi
  FROM jurisdiction_rates
),
base AS (SELECT x.*, j.code AS jurisdiction_code FROM d2 x LEFT JOIN lj j USING (source_file, row_no)),
lr AS (
  SELECT DISTINCT b.source_file, b.row_no, r.comp, r.rate
  FROM base b JOIN rr r ON r.code = b.jurisdiction_code AND b.local_date >= r.lo AND b.local_date <= r.hi
),
bad AS (SELECT DISTINCT source_file, row_no FROM lr GROUP BY source_file, row_no, comp HAVING count(*) > 1),
ex AS (
  SELECT DISTINCT nullif(trim(jurisdiction_code, E' \t\n\r' || chr(160)), '') AS code,
    lower(nullif(trim(class, E' \t\n\r' || chr(160)), '')) AS cls, lower(nullif(trim(component, E' \t\n\r' || chr(160)), '')) AS comp
  FROM local_exemptions
),
eff AS (
  SELECT b.source_file, b.row_no,
    coalesce(sum(CASE WHEN lr.comp = 'state' AND b.taxability_final = 'Taxable' AND x.comp IS NULL THEN lr.rate ELSE 0 END), 0) AS st,
    coalesce(sum(CASE WHEN lr.comp <> 'state' AND b.taxability_final <> 'Exempt' AND x.comp IS NULL THEN lr.rate ELSE 0 END), 0) AS loc
  FROM base b
  LEFT JOIN lr ON lr.source_file = b.source_file AND lr.row_no = b.row_no
    AND NOT EXISTS (SELECT 1 FROM bad z WHERE z.source_file = b.source_file AND z.row_no = b.row_no)
  LEFT JOIN ex x ON x.code = b.jurisdiction_code AND x.cls = lower(b.class) AND x.comp = lr.comp
  GROUP BY b.source_file, b.row_no
),
cat AS (
  SELECT nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku,
    CASE WHEN count(DISTINCT nullif(trim(gtin, E' \t\n\r' || chr(160)), '')) = 1
         THEN max(nullif(trim(gtin, E' \t\n\r' || chr(160)), '')) END AS gtin
  FROM product_catalog GROUP BY 1
),
q AS (
  SELECT b.*, CAST(f.st AS DECIMAL(9,6)) AS eff_state_rate, CAST(f.loc AS DECIMAL(9,6)) AS eff_local_rate,
    CAST(f.st + f.loc AS DECIMAL(9,6)) AS eff_total_rate,
    CAST(abs(b.gross) * 100 AS HUGEINT) * 1000000 AS n, 1000000 + CAST((f.st + f.loc) * 1000000 AS HUGEINT) AS dd,
    sign(b.gross) AS s, c.gtin AS cat_gtin
  FROM base b JOIN eff f USING (source_file, row_no) LEFT JOIN cat c ON c.sku = b.sku
),
c AS (
  SELECT *, n // dd + CASE WHEN 2 * (n % dd) > dd OR (2 * (n % dd) = dd AND (n // dd) % 2 = 1) THEN 1 ELSE 0 END AS cents FROM q
)
SELECT source_file, row_no, device_id, local_date AS order_date, sku, coalesce(cat_gtin, 'EXCEPTION_PENDING') AS gtin,
  jurisdiction_code, taxability_final, decision_path, eff_state_rate, eff_local_rate, eff_total_rate, gross,
  CAST(CASE WHEN eff_total_rate > 0 THEN gross ELSE 0 END AS DECIMAL(18,2)) AS taxable_gross,
  CAST(CASE WHEN eff_total_rate > 0 THEN 0 ELSE gross END AS DECIMAL(18,2)) AS nontax_gross,
  CAST(s * cents / 100.0 AS DECIMAL(18,2)) AS true_sales,
  CAST(gross - CAST(s * cents / 100.0 AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS sales_tax_computed
FROM c
