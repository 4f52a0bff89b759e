-- Rate segments per jurisdiction from the valid, de-duplicated rate rows.
WITH r AS (
  SELECT DISTINCT nullif(trim(jurisdiction_code, E' \t\n\r' || chr(160)), '') AS code,
    CASE WHEN lower(trim(component, E' \t\n\r' || chr(160))) = 'rtd' THEN 'RTD'
         ELSE upper(substr(trim(component, E' \t\n\r' || chr(160)), 1, 1)) || lower(substr(trim(component, E' \t\n\r' || chr(160)), 2)) END AS component,
    CAST(rate AS DECIMAL(9,6)) AS rate, rate_effective_from AS lo, rate_effective_to AS hi
  FROM jurisdiction_rates
  WHERE rate_effective_from IS NOT NULL AND rate_effective_to IS NOT NULL AND rate_effective_from <= rate_effective_to
),
b AS (
  SELECT DISTINCT code, lo AS d FROM r UNION SELECT DISTINCT code, CAST(hi + INTERVAL 1 DAY AS DATE) FROM r
),
seg AS (
  SELECT code, d AS seg_from, CAST(lead(d) OVER (PARTITION BY code ORDER BY d) - INTERVAL 1 DAY AS DATE) AS seg_to FROM b
)
SELECT s.code AS jurisdiction_code, s.seg_from AS segment_from, s.seg_to AS segment_to,
  list(struct_pack(component := r.component, rate := r.rate) ORDER BY r.component, r.rate) AS components,
  CAST(sum(r.rate) AS DECIMAL(9,6)) AS total_rate
FROM seg s JOIN r ON r.code = s.code AND r.lo <= s.seg_from AND r.hi >= s.seg_to
WHERE s.seg_to IS NOT NULL
GROUP BY s.code, s.seg_from, s.seg_to
