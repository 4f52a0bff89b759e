-- Rate-table findings per jurisdiction and upper-cased component.
WITH raw AS (
  SELECT nullif(trim(jurisdiction_code, E' \t\n\r' || chr(160)), '') AS code, upper(nullif(trim(component, E' \t\n\r' || chr(160)), '')) AS comp,
    CAST(rate AS DECIMAL(9,6)) AS rate, rate_effective_from AS lo, rate_effective_to AS hi,
    component AS raw_comp, jurisdiction_code AS raw_code
  FROM jurisdiction_rates
),
dups AS (SELECT code, comp, rate, lo, hi, count(*) AS n FROM raw GROUP BY code, comp, rate, lo, hi, raw_comp, raw_code HAVING count(*) > 1),
r AS (SELECT DISTINCT code, comp, rate, lo, hi FROM raw),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY code, comp ORDER BY lo, hi, rate) AS id FROM r
  WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi
),
cov AS (
  SELECT *, max(hi) OVER (PARTITION BY code, comp ORDER BY lo, hi, rate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM valid
)
SELECT code AS jurisdiction_code, comp AS component, 'missing_bound' AS finding, lo AS from_date, hi AS to_date, rate
FROM r WHERE lo IS NULL OR hi IS NULL
UNION ALL SELECT code, comp, 'reversed', lo, hi, rate FROM r WHERE lo > hi
UNION ALL SELECT code, comp, 'duplicate', lo, hi, rate FROM dups, range(CAST(n - 1 AS BIGINT))
UNION ALL
SELECT a.code, a.comp, 'overlap', b.lo, least(a.hi, b.hi), CAST(NULL AS DECIMAL(9,6))
FROM valid a JOIN valid b ON a.code IS NOT DISTINCT FROM b.code AND a.comp IS NOT DISTINCT FROM b.comp
  AND a.id < b.id AND b.lo <= a.hi AND a.lo <= b.hi
UNION ALL
SELECT code, comp, 'gap', CAST(covered + INTERVAL 1 DAY AS DATE), CAST(lo - INTERVAL 1 DAY AS DATE), CAST(NULL AS DECIMAL(9,6))
FROM cov WHERE lo > covered + INTERVAL 1 DAY
