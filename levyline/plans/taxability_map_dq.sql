-- input: taxability_map
SELECT 'null_key' AS finding, class_category, CAST(NULL AS VARCHAR) AS value, source_file FROM tmap WHERE class_category IS NULL
UNION ALL
SELECT 'conflicting_key', class_category, CAST(count(*) AS VARCHAR), min(source_file)
FROM tmap WHERE class_category IS NOT NULL GROUP BY class_category
HAVING count(DISTINCT coalesce(assumed_taxability, '~') || '|' || coalesce(rule_code, '~') || '|' || coalesce(class_notes, '~')) > 1
UNION ALL
SELECT 'bad_label', class_category, assumed_taxability, source_file FROM tmap
WHERE NOT coalesce(lower(assumed_taxability) IN ('taxable', 'exempt', 'local only', 'local-only'), false)
