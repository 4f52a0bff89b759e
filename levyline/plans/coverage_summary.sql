-- input: component_fact
SELECT count(*) AS lines,
  count(*) FILTER (WHERE NOT (no_class OR no_jurisdiction OR no_rate)) AS mapped_lines,
  (count(*) FILTER (WHERE NOT (no_class OR no_jurisdiction OR no_rate)))::DOUBLE / count(*) AS line_coverage,
  CAST(sum(abs(amount)) AS DECIMAL(18,2)) AS abs_sales,
  CAST(coalesce(sum(abs(amount)) FILTER (WHERE NOT (no_class OR no_jurisdiction OR no_rate)), 0) AS DECIMAL(18,2)) AS mapped_abs_sales,
  CASE WHEN sum(abs(amount)) <> 0 THEN (coalesce(sum(abs(amount)) FILTER (WHERE NOT (no_class OR no_jurisdiction OR no_rate)), 0))::DOUBLE
       / (sum(abs(amount)))::DOUBLE END AS sales_coverage,
  (count(*) FILTER (WHERE NOT (no_class OR no_jurisdiction OR no_rate)))::DOUBLE / count(*) >= 0.99 AS passed
FROM fact
