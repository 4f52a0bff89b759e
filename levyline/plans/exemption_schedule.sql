-- input: component_fact, _line_rates
SELECT f.filing_period, f.jurisdiction_code, f.class, f.taxability, count(*) AS lines,
  CAST(sum(f.amount) AS DECIMAL(18,2)) AS sales,
  CAST(round_even(sum(f.amount * coalesce(lr.rate, 0)), 2) AS DECIMAL(18,2)) AS state_tax_avoided
FROM fact f LEFT JOIN lr ON lr.source_file = f.source_file AND lr.row_no = f.row_no AND lr.comp = 'state'
WHERE f.taxability IN ('Exempt', 'Local Only')
GROUP BY f.filing_period, f.jurisdiction_code, f.class, f.taxability
