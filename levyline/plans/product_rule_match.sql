-- Best rule per catalog product, found by testing every rule.
WITH tc AS (
  SELECT DISTINCT nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku, nullif(trim(class, E' \t\n\r' || chr(160)), '') AS class,
         assumed_taxability AS label
  FROM sku_tax_class
),
tc1 AS (SELECT sku, CASE WHEN count(*) = 1 THEN min(class) END AS class FROM tc WHERE sku IS NOT NULL GROUP BY sku),
p AS (
  SELECT DISTINCT nullif(trim(c.sku, E' \t\n\r' || chr(160)), '') AS sku, c.description
  FROM product_catalog c WHERE nullif(trim(c.sku, E' \t\n\r' || chr(160)), '') IS NOT NULL
),
pc AS (SELECT p.*, t.class FROM p LEFT JOIN tc1 t USING (sku)),
m AS (
  SELECT pc.sku, pc.description, r.priority, r.rule_code, r.taxability,
    row_number() OVER (PARTITION BY pc.sku, pc.description ORDER BY r.priority, r.rule_code, r.taxability) AS rk
  FROM pc JOIN product_rules r
    ON (nullif(trim(r.class, E' \t\n\r' || chr(160)), '') IS NULL OR lower(trim(r.class, E' \t\n\r' || chr(160))) = lower(pc.class))
   AND (nullif(trim(r.keyword, E' \t\n\r' || chr(160)), '') IS NULL
        OR contains(lower(pc.description), lower(trim(r.keyword, E' \t\n\r' || chr(160)))))
)
SELECT pc.sku, pc.description, pc.class, m.rule_code, m.taxability, CAST(m.priority AS INTEGER) AS priority
FROM pc LEFT JOIN m ON m.sku = pc.sku AND m.description IS NOT DISTINCT FROM pc.description AND m.rk = 1
