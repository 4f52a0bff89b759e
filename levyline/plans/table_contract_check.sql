-- Required columns of each input table with their blank-cell counts.
SELECT 'order_details' AS table_name, 'source_file' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "source_file" IS NULL OR trim(CAST("source_file" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'row_no' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "row_no" IS NULL OR trim(CAST("row_no" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'txn_date' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "txn_date" IS NULL OR trim(CAST("txn_date" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'device_number' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "device_number" IS NULL OR trim(CAST("device_number" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'sku' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "sku" IS NULL OR trim(CAST("sku" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'product_desc' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "product_desc" IS NULL OR trim(CAST("product_desc" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'qty' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "qty" IS NULL OR trim(CAST("qty" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'net_sales' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "net_sales" IS NULL OR trim(CAST("net_sales" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM order_details
UNION ALL
SELECT 'order_details' AS table_name, 'txn_status' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "txn_status" IS NULL OR trim(CAST("txn_status" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM order_details
UNION ALL
SELECT 'device_exports' AS table_name, 'source_file' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "source_file" IS NULL OR trim(CAST("source_file" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'row_no' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "row_no" IS NULL OR trim(CAST("row_no" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'device_id' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "device_id" IS NULL OR trim(CAST("device_id" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'device_name' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "device_name" IS NULL OR trim(CAST("device_name" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'location_name' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "location_name" IS NULL OR trim(CAST("location_name" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'timestamp' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "timestamp" IS NULL OR trim(CAST("timestamp" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'order_date' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "order_date" IS NULL OR trim(CAST("order_date" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'sku' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "sku" IS NULL OR trim(CAST("sku" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'gtin' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "gtin" IS NULL OR trim(CAST("gtin" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'description' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "description" IS NULL OR trim(CAST("description" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'class_label_raw' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "class_label_raw" IS NULL OR trim(CAST("class_label_raw" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'qty' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "qty" IS NULL OR trim(CAST("qty" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'unit_price' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "unit_price" IS NULL OR trim(CAST("unit_price" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'extended_price' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "extended_price" IS NULL OR trim(CAST("extended_price" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'discount' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "discount" IS NULL OR trim(CAST("discount" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'device_exports' AS table_name, 'tax_collected' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "tax_collected" IS NULL OR trim(CAST("tax_collected" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM device_exports
UNION ALL
SELECT 'sku_tax_class' AS table_name, 'sku' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "sku" IS NULL OR trim(CAST("sku" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM sku_tax_class
UNION ALL
SELECT 'sku_tax_class' AS table_name, 'class' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "class" IS NULL OR trim(CAST("class" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM sku_tax_class
UNION ALL
SELECT 'sku_tax_class' AS table_name, 'assumed_taxability' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "assumed_taxability" IS NULL OR trim(CAST("assumed_taxability" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM sku_tax_class
UNION ALL
SELECT 'sku_tax_class' AS table_name, 'notes' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "notes" IS NULL OR trim(CAST("notes" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM sku_tax_class
UNION ALL
SELECT 'sku_tax_class' AS table_name, 'policy_source' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "policy_source" IS NULL OR trim(CAST("policy_source" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM sku_tax_class
UNION ALL
SELECT 'sku_tax_class' AS table_name, 'last_updated' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "last_updated" IS NULL OR trim(CAST("last_updated" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM sku_tax_class
UNION ALL
SELECT 'machine_map' AS table_name, 'device_id' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "device_id" IS NULL OR trim(CAST("device_id" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM machine_map
UNION ALL
SELECT 'machine_map' AS table_name, 'jurisdiction_code' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "jurisdiction_code" IS NULL OR trim(CAST("jurisdiction_code" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM machine_map
UNION ALL
SELECT 'machine_map' AS table_name, 'zip' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "zip" IS NULL OR trim(CAST("zip" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM machine_map
UNION ALL
SELECT 'machine_map' AS table_name, 'jurisdiction_name' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "jurisdiction_name" IS NULL OR trim(CAST("jurisdiction_name" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM machine_map
UNION ALL
SELECT 'machine_map' AS table_name, 'effective_from' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "effective_from" IS NULL OR trim(CAST("effective_from" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM machine_map
UNION ALL
SELECT 'machine_map' AS table_name, 'effective_to' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "effective_to" IS NULL OR trim(CAST("effective_to" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM machine_map
UNION ALL
SELECT 'jurisdiction_rates' AS table_name, 'jurisdiction_code' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "jurisdiction_code" IS NULL OR trim(CAST("jurisdiction_code" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM jurisdiction_rates
UNION ALL
SELECT 'jurisdiction_rates' AS table_name, 'component' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "component" IS NULL OR trim(CAST("component" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM jurisdiction_rates
UNION ALL
SELECT 'jurisdiction_rates' AS table_name, 'rate' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "rate" IS NULL OR trim(CAST("rate" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM jurisdiction_rates
UNION ALL
SELECT 'jurisdiction_rates' AS table_name, 'rate_effective_from' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "rate_effective_from" IS NULL OR trim(CAST("rate_effective_from" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM jurisdiction_rates
UNION ALL
SELECT 'jurisdiction_rates' AS table_name, 'rate_effective_to' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "rate_effective_to" IS NULL OR trim(CAST("rate_effective_to" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM jurisdiction_rates
UNION ALL
SELECT 'product_catalog' AS table_name, 'sku' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "sku" IS NULL OR trim(CAST("sku" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'gtin' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "gtin" IS NULL OR trim(CAST("gtin" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'description' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "description" IS NULL OR trim(CAST("description" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'unit_cost' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "unit_cost" IS NULL OR trim(CAST("unit_cost" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'catalog_name' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "catalog_name" IS NULL OR trim(CAST("catalog_name" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'updated_on' AS column_name, true AS present, count(*) AS rows,
  count(*) FILTER (WHERE "updated_on" IS NULL OR trim(CAST("updated_on" AS VARCHAR), E' \t\n\r' || chr(160)) = '') AS blank_cells
FROM product_catalog
