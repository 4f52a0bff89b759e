-- input: component_fact
SELECT filing_period, jurisdiction_code, count(*) AS refund_lines,
  CAST(sum(amount) AS DECIMAL(18,2)) AS refund_amount, CAST(sum(tax_total) AS DECIMAL(18,2)) AS refund_tax
FROM fact WHERE amount < 0 GROUP BY filing_period, jurisdiction_code
