-- input: audit_fact, conform_device_exports
WITH a AS (
  SELECT au.*, x.tax_collected,
    CASE WHEN au.order_date IS NOT NULL THEN CAST(year(au.order_date) AS VARCHAR) || '_Q' || CAST(quarter(au.order_date) AS VARCHAR) END AS filing_period
  FROM audit au JOIN exports x USING (source_file, row_no)
)
SELECT filing_period, jurisdiction_code, CAST(sum(sales_tax_computed) AS DECIMAL(18,2)) AS computed,
  CAST(coalesce(sum(tax_collected), 0) AS DECIMAL(18,2)) AS collected,
  CAST(coalesce(sum(tax_collected), 0) - sum(sales_tax_computed) AS DECIMAL(18,2)) AS delta,
  abs(coalesce(sum(tax_collected), 0) - sum(sales_tax_computed)) <= 0.02 AS within
FROM a GROUP BY filing_period, jurisdiction_code
