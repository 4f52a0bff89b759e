-- input: workbook_rates
-- Published rate-workbook totals on 2025-07-01 against the rate table on the same day.
WITH w AS (
  SELECT DISTINCT jurisdiction_code, lower(component) AS comp, rate, rate_effective_from, rate_effective_to FROM wrates
  WHERE rate IS NOT NULL AND rate_effective_from <= DATE '2025-07-01' AND rate_effective_to >= DATE '2025-07-01'
),
expected AS (
  SELECT jurisdiction_code, CAST(sum(rate) AS DECIMAL(9,6)) AS expected_total,
    CAST(sum(CASE WHEN comp <> 'state' THEN rate ELSE 0 END) AS DECIMAL(9,6)) AS expected_local
  FROM w GROUP BY jurisdiction_code
),
r AS (
  SELECT DISTINCT nullif(trim(jurisdiction_code, E' \t\n\r' || chr(160)), '') AS code,
    lower(nullif(trim(component, E' \t\n\r' || chr(160)), '')) AS comp, CAST(rate AS DECIMAL(9,6)) AS rate,
    rate_effective_from, rate_effective_to
  FROM jurisdiction_rates WHERE rate_effective_from <= DATE '2025-07-01' AND rate_effective_to >= DATE '2025-07-01'
),
actual AS (
  SELECT code, CAST(sum(rate) AS DECIMAL(9,6)) AS actual_total,
    CAST(sum(rate) - sum(CASE WHEN comp = 'state' THEN rate ELSE 0 END) AS DECIMAL(9,6)) AS actual_local
  FROM r GROUP BY code
)
SELECT e.jurisdiction_code, e.expected_total, a.actual_total, e.expected_local, a.actual_local,
  coalesce(a.actual_total = e.expected_total AND a.actual_local = e.expected_local, false) AS passed
FROM expected e LEFT JOIN actual a ON a.code = e.jurisdiction_code
