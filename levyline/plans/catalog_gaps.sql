-- input: conform_order_lines
WITH cat AS (
  SELECT nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku, bool_or(nullif(trim(gtin, E' \t\n\r' || chr(160)), '') IS NOT NULL) AS has_gtin
  FROM product_catalog GROUP BY 1
)
SELECT l.sku, 'EXCEPTION_PENDING' AS status, count(*) AS lines, CAST(sum(l.amount) AS DECIMAL(18,2)) AS sales,
  bool_or(c.sku IS NOT NULL) AS in_catalog
FROM lines l LEFT JOIN cat c ON c.sku = l.sku
WHERE l.status_ok AND l.sku IS NOT NULL AND NOT coalesce(c.has_gtin, false)
GROUP BY l.sku
