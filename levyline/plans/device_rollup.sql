-- input: component_fact
SELECT CAST(CASE grouping(jurisdiction_code, device_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  jurisdiction_code, device_id, count(*) AS lines,
  CAST(sum(amount) AS DECIMAL(18,2)) AS gross_sales,
  CAST(sum(CASE WHEN taxability = 'Exempt' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS exempt_sales,
  CAST(sum(amount) - sum(CASE WHEN taxability = 'Exempt' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS taxable_sales,
  CAST(sum(tax_total) AS DECIMAL(18,2)) AS tax_due
FROM fact GROUP BY ROLLUP (jurisdiction_code, device_id)
