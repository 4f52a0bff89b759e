-- Rates in force on 2025-12-31 per jurisdiction.
WITH r AS (
  SELECT DISTINCT trim(jurisdiction_code, E' \t\n\r' || chr(160)) AS jurisdiction_code, lower(trim(component, E' \t\n\r' || chr(160))) AS comp,
    CAST(rate AS DECIMAL(9,6)) AS rate, rate_effective_from, rate_effective_to
  FROM jurisdiction_rates
  WHERE rate_effective_from <= DATE '2025-12-31' AND rate_effective_to >= DATE '2025-12-31'
)
SELECT jurisdiction_code, CAST(sum(rate) AS DECIMAL(9,6)) AS total_rate,
  CAST(sum(CASE WHEN comp = 'state' THEN rate ELSE 0 END) AS DECIMAL(9,6)) AS state_rate,
  CAST(sum(rate) - sum(CASE WHEN comp = 'state' THEN rate ELSE 0 END) AS DECIMAL(9,6)) AS local_rate,
  CAST(count(*) AS INTEGER) AS components
FROM r GROUP BY jurisdiction_code
