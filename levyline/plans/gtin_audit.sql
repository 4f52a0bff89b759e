-- input: conform_device_exports
WITH cat AS (
  SELECT DISTINCT nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku, nullif(trim(gtin, E' \t\n\r' || chr(160)), '') AS gtin FROM product_catalog
),
listed AS (SELECT * FROM cat WHERE sku IS NOT NULL AND gtin IS NOT NULL),
sold AS (SELECT sku, gtin, count(*) AS lines FROM exports WHERE sku IS NOT NULL AND gtin IS NOT NULL GROUP BY ALL),
checked AS (
  SELECT *, regexp_full_match(gtin, '[0-9]{14}') AND list_sum(list_transform(range(1, 15),
    lambda i: coalesce(TRY_CAST(substr(gtin, CAST(i AS INT), 1) AS INT), 0) * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END)) % 10 = 0 AS valid
  FROM listed
),
found AS (
  SELECT 'bad_gtin' AS finding, sku, gtin FROM checked WHERE NOT valid
  UNION ALL SELECT 'shared_gtin', sku, gtin FROM listed WHERE gtin IN (SELECT gtin FROM listed GROUP BY gtin HAVING count(*) > 1)
  UNION ALL SELECT 'not_in_catalog', sku, gtin FROM sold ANTI JOIN listed USING (sku, gtin)
)
SELECT finding, found.sku, found.gtin, coalesce(lines, 0) AS lines FROM found LEFT JOIN sold USING (sku, gtin)
