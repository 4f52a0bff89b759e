-- input: component_fact
WITH landed AS (SELECT file_name, max(modified_at) AS modified_at FROM landed_files GROUP BY file_name),
q AS (
  SELECT f.*, m.modified_at, CAST(timezone('UTC', m.modified_at) AS DATE) AS landed_day,
    CAST(make_date(CAST(substr(f.filing_period, 1, 4) AS INTEGER), CAST(substr(f.filing_period, 7, 1) AS INTEGER) * 3 - 2, 1)
         + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS period_end
  FROM fact f JOIN landed m ON m.file_name = f.source_file
  WHERE f.filing_period IS NOT NULL
)
SELECT filing_period, jurisdiction_code, count(*) AS late_lines, CAST(sum(amount) AS DECIMAL(18,2)) AS late_sales,
  CAST(sum(tax_total) AS DECIMAL(18,2)) AS late_tax, max(modified_at) AS last_landed
FROM q WHERE landed_day > period_end + INTERVAL 30 DAY
GROUP BY filing_period, jurisdiction_code
