-- input: audit_fact, conform_device_exports
WITH a AS (
  SELECT au.*, x.tax_collected, round_even(au.gross * au.eff_total_rate, 2) AS due_line,
    CASE WHEN au.order_date IS NOT NULL THEN CAST(year(au.order_date) AS VARCHAR) || '_Q' || CAST(quarter(au.order_date) AS VARCHAR) END AS filing_period
  FROM audit au JOIN exports x USING (source_file, row_no)
)
SELECT device_id, filing_period, count(*) AS lines, count(tax_collected) AS lines_with_collected,
  CAST(coalesce(sum(tax_collected), 0) AS DECIMAL(18,2)) AS collected,
  CAST(coalesce(sum(due_line) FILTER (WHERE tax_collected IS NOT NULL), 0) AS DECIMAL(18,2)) AS due,
  CAST(coalesce(sum(tax_collected), 0) - coalesce(sum(due_line) FILTER (WHERE tax_collected IS NOT NULL), 0) AS DECIMAL(18,2)) AS difference
FROM a GROUP BY device_id, filing_period
