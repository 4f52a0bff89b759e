-- input: conform_device_exports
WITH tc AS (
  SELECT DISTINCT nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku, nullif(trim(class, E' \t\n\r' || chr(160)), '') AS class,
         assumed_taxability AS label
  FROM sku_tax_class
),
tc1 AS (
  SELECT sku, CASE WHEN count(*) = 1 THEN upper(min(class)) END AS policy_class FROM tc WHERE sku IS NOT NULL GROUP BY sku
)
SELECT e.sku, e.class_label, t.policy_class, count(*) AS lines
FROM exports e LEFT JOIN tc1 t ON t.sku = e.sku
WHERE e.sku IS NOT NULL AND e.class_label IS NOT NULL AND (t.policy_class IS NULL OR t.policy_class <> e.class_label)
GROUP BY e.sku, e.class_label, t.policy_class
