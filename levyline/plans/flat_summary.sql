-- input: flat_fact
SELECT jurisdiction_code, count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS sales,
  CAST(sum(line_tax) AS DECIMAL(18,2)) AS tax
FROM flat WHERE jurisdiction_code IS NOT NULL GROUP BY jurisdiction_code
