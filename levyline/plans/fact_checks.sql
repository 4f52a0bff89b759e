-- input: component_fact, conform_order_lines
SELECT 'lines_in_out' AS "check", CAST((SELECT count(*) FROM lines WHERE status_ok) AS DECIMAL(38,2)) AS expected,
  CAST((SELECT count(*) FROM fact) AS DECIMAL(38,2)) AS actual,
  (SELECT count(*) FROM lines WHERE status_ok) = (SELECT count(*) FROM fact) AS passed
UNION ALL
SELECT 'sales_in_out', CAST((SELECT coalesce(sum(amount), 0) FROM lines WHERE status_ok) AS DECIMAL(38,2)),
  CAST((SELECT coalesce(sum(amount), 0) FROM fact) AS DECIMAL(38,2)),
  (SELECT coalesce(sum(amount), 0) FROM lines WHERE status_ok) = (SELECT coalesce(sum(amount), 0) FROM fact)
UNION ALL
SELECT 'not_empty', CAST(1 AS DECIMAL(38,2)), CAST(CASE WHEN (SELECT count(*) FROM fact) > 0 THEN 1 ELSE 0 END AS DECIMAL(38,2)),
  (SELECT count(*) FROM fact) > 0
UNION ALL
SELECT 'null_class', CAST(0 AS DECIMAL(38,2)), CAST((SELECT count(*) FROM fact WHERE class IS NULL) AS DECIMAL(38,2)),
  (SELECT count(*) FROM fact WHERE class IS NULL) = 0
UNION ALL
SELECT 'null_jurisdiction', CAST(0 AS DECIMAL(38,2)),
  CAST((SELECT count(*) FROM fact WHERE jurisdiction_code IS NULL) AS DECIMAL(38,2)),
  (SELECT count(*) FROM fact WHERE jurisdiction_code IS NULL) = 0
