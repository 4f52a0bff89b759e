-- input: component_fact, _line_rates
SELECT f.filing_period, f.jurisdiction_code,
  CASE lr.comp WHEN 'rtd' THEN 'RTD' ELSE upper(substr(lr.comp, 1, 1)) || substr(lr.comp, 2) END AS component,
  CAST(sum(f.amount) AS DECIMAL(18,2)) AS gross_sales,
  CAST(sum(CASE WHEN f.taxability = 'Exempt' OR (f.taxability = 'Local Only' AND lr.comp = 'state') THEN f.amount ELSE 0 END)
       AS DECIMAL(18,2)) AS exempt_sales,
  CAST(sum(CASE WHEN f.taxability = 'Exempt' OR (f.taxability = 'Local Only' AND lr.comp = 'state') THEN 0 ELSE f.amount END)
       AS DECIMAL(18,2)) AS taxable_sales,
  CAST(sum(round_even(CASE WHEN f.taxability = 'Exempt' OR (f.taxability = 'Local Only' AND lr.comp = 'state') THEN 0
                           ELSE round_even(f.amount * lr.rate, 4) END, 2)) AS DECIMAL(18,2)) AS tax
FROM fact f JOIN lr USING (source_file, row_no)
WHERE f.filing_period IS NOT NULL AND f.jurisdiction_code IS NOT NULL
GROUP BY f.filing_period, f.jurisdiction_code, lr.comp
