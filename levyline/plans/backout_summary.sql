-- input: tax_in_backout
SELECT jurisdiction_code, count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS gross,
  CAST(sum(true_sales) AS DECIMAL(18,2)) AS true_sales, CAST(sum(tax_included) AS DECIMAL(18,2)) AS tax_included
FROM backout GROUP BY jurisdiction_code
