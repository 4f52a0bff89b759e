-- input: component_fact, _line_rates
SELECT f.source_file, f.row_no, f.jurisdiction_code,
  CASE lr.comp WHEN 'rtd' THEN 'RTD' WHEN NULL THEN NULL ELSE upper(substr(lr.comp, 1, 1)) || substr(lr.comp, 2) END AS component,
  lr.rate, f.amount,
  CAST(CASE WHEN lr.comp IS NULL THEN NULL
            WHEN f.taxability = 'Exempt' THEN 0
            WHEN f.taxability = 'Local Only' AND lr.comp = 'state' THEN 0
            ELSE round_even(f.amount * lr.rate, 4) END AS DECIMAL(18,4)) AS component_tax
FROM fact f LEFT JOIN lr USING (source_file, row_no)
