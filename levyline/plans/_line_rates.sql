-- input: component_fact
-- Rate rows in force for each fact line; lines where one component has two rates get none.
WITH rr AS (
  SELECT DISTINCT trim(jurisdiction_code, E' \t\n\r' || chr(160)) AS code, lower(trim(component, E' \t\n\r' || chr(160))) AS comp,
         CAST(rate AS DECIMAL(9,6)) AS rate, rate_effective_from AS lo, rate_effective_to AS hi
  FROM jurisdiction_rates
),
d AS (
  SELECT DISTINCT f.source_file, f.row_no, r.comp, r.rate
  FROM fact f JOIN rr r ON r.code = f.jurisdiction_code AND f.txn_date >= r.lo AND f.txn_date <= r.hi
),
bad AS (SELECT DISTINCT source_file, row_no FROM d GROUP BY source_file, row_no, comp HAVING count(*) > 1)
SELECT d.* FROM d WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.source_file = d.source_file AND b.row_no = d.row_no)
