-- input: component_fact
-- Rate rows per (jurisdiction, day) pairs asked for by the what-if statements, with the one-rate-per-component rule.
SELECT DISTINCT trim(jurisdiction_code, E' \t\n\r' || chr(160)) AS code, lower(trim(component, E' \t\n\r' || chr(160))) AS comp,
  CAST(rate AS DECIMAL(9,6)) AS rate, rate_effective_from AS lo, rate_effective_to AS hi
FROM jurisdiction_rates
