-- Best sheet per workbook and logical table by match tier, candidate order and sheet number.
WITH sheets AS (SELECT DISTINCT file_name, sheet_name, sheet_no FROM workbook_rows),
cand(logical_table, cand_no, name, pattern) AS (VALUES
  ('tax_class', 0, 'Tax_Class', '(?i)Tax_Class'), ('tax_class', 1, 'Tax Class', '(?i)Tax Class'),
  ('rates', 0, 'Jurisdiction_Rates', '(?i)Jurisdiction_Rates'), ('machine_map', 0, 'Machine_Map', '(?i)Machine_Map'),
  ('orders', 0, 'Order details_*', '(?i)Order details_.*')
),
hits AS (
  SELECT s.file_name, c.logical_table, s.sheet_name, s.sheet_no, c.cand_no,
    CASE WHEN s.sheet_name = c.name THEN 1
         WHEN lower(trim(s.sheet_name, E' \t\n\r' || chr(160))) = lower(c.name) THEN 2
         WHEN regexp_full_match(trim(s.sheet_name, E' \t\n\r' || chr(160)), c.pattern) THEN 3 END AS tier
  FROM sheets s CROSS JOIN cand c
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, logical_table ORDER BY tier, cand_no, sheet_no, sheet_name) AS rk
  FROM hits WHERE tier IS NOT NULL
)
SELECT file_name, logical_table, sheet_name, sheet_no, CAST(tier AS INTEGER) AS match_tier FROM ranked WHERE rk = 1
