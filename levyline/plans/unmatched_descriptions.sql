-- input: component_fact, conform_order_lines
WITH g AS (
  SELECT nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku FROM product_catalog
  WHERE nullif(trim(gtin, E' \t\n\r' || chr(160)), '') IS NOT NULL GROUP BY 1
),
f AS (
  SELECT fact.*, l.bad_amount, l.description, g.sku IS NULL AS no_gtin
  FROM fact JOIN lines l USING (source_file, row_no) LEFT JOIN g ON g.sku = fact.sku
),
r AS (
  SELECT description, amount, 'bad_date' AS reason FROM f WHERE txn_date IS NULL
  UNION ALL SELECT description, amount, 'bad_amount' FROM f WHERE bad_amount
  UNION ALL SELECT description, amount, 'no_class' FROM f WHERE no_class
  UNION ALL SELECT description, amount, 'no_jurisdiction' FROM f WHERE no_jurisdiction
  UNION ALL SELECT description, amount, 'no_rate' FROM f WHERE no_rate
  UNION ALL SELECT description, amount, 'no_gtin' FROM f WHERE no_gtin
)
SELECT upper(trim(description, E' \t\n\r' || chr(160))) AS description, reason, count(*) AS lines,
  CAST(sum(amount) AS DECIMAL(18,2)) AS sales, reason <> 'no_gtin' AS critical
FROM r GROUP BY 1, 2
