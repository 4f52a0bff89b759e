-- input: component_fact, _line_rates
-- True sales in integer arithmetic: cents times 10^6 divided by (1 + rate) times 10^6, rounded half-even.
WITH tot AS (
  SELECT f.source_file, f.row_no,
    coalesce(sum(CASE WHEN f.taxability = 'Exempt' THEN 0
                      WHEN f.taxability = 'Local Only' AND lr.comp = 'state' THEN 0 ELSE lr.rate END), 0) AS total_rate
  FROM fact f LEFT JOIN lr USING (source_file, row_no) GROUP BY f.source_file, f.row_no
),
q AS (
  SELECT f.source_file, f.row_no, f.jurisdiction_code, f.amount, CAST(t.total_rate AS DECIMAL(9,6)) AS total_rate,
    CAST(abs(f.amount) * 100 AS HUGEINT) * 1000000 AS n,
    1000000 + CAST(t.total_rate * 1000000 AS HUGEINT) AS d,
    sign(f.amount) AS s
  FROM fact f JOIN tot t USING (source_file, row_no)
),
r AS (
  SELECT *, n // d AS quo, n % d AS rem FROM q
),
c AS (
  SELECT *, quo + CASE WHEN 2 * rem > d OR (2 * rem = d AND quo % 2 = 1) THEN 1 ELSE 0 END AS cents FROM r
)
SELECT source_file, row_no, jurisdiction_code, amount, total_rate,
  CAST(s * cents / 100.0 AS DECIMAL(18,2)) AS true_sales,
  CAST(amount - CAST(s * cents / 100.0 AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS tax_included
FROM c
