-- input: sheet_resolve
-- Non-empty body rows of every resolved sheet, with the sheet's header lower-cased and trimmed.
WITH rows_ AS (SELECT DISTINCT ON (file_name, sheet_no, row_no) * FROM workbook_rows),
hdr AS (
  SELECT file_name, sheet_no, list_transform(cells, lambda x: lower(trim(x, E' \t\n\r' || chr(160)))) AS header
  FROM rows_ WHERE row_no = 0
)
SELECT s.logical_table, r.file_name, r.sheet_name, r.sheet_no, r.row_no, r.cells, h.header
FROM rows_ r JOIN sheets_chosen s ON s.file_name = r.file_name AND s.sheet_no = r.sheet_no
JOIN hdr h ON h.file_name = r.file_name AND h.sheet_no = r.sheet_no
WHERE r.row_no > 0 AND len(list_filter(r.cells, lambda x: nullif(trim(x, E' \t\n\r' || chr(160)), '') IS NOT NULL)) > 0
