-- Policy sheets named 'tax class' promoted by their header row, keyed, trimmed and title-cased.
WITH rows_ AS (SELECT DISTINCT ON (file_name, sheet_no, row_no) * FROM workbook_rows),
pol AS (SELECT DISTINCT file_name, sheet_no FROM rows_ WHERE lower(trim(sheet_name, E' \t\n\r' || chr(160))) = 'tax class'),
hdr AS (
  SELECT file_name, sheet_no, list_transform(cells, lambda x: trim(x, E' \t\n\r' || chr(160))) AS header FROM rows_ WHERE row_no = 0
),
b AS (
  SELECT r.file_name, r.sheet_name, r.cells, h.header
  FROM rows_ r JOIN pol p USING (file_name, sheet_no) JOIN hdr h USING (file_name, sheet_no)
  WHERE r.row_no > 0
),
pick AS (
  SELECT file_name, sheet_name,
    CASE WHEN coalesce(list_position(header, 'Class/Category'), 0) > 0
           THEN upper(nullif(trim(cells[list_position(header, 'Class/Category')], E' \t\n\r' || chr(160)), ''))
         ELSE nullif(upper(concat_ws('/',
                nullif(trim(cells[nullif(list_position(header, 'Class'), 0)], E' \t\n\r' || chr(160)), ''),
                nullif(trim(cells[nullif(list_position(header, 'Category'), 0)], E' \t\n\r' || chr(160)), ''))), '') END AS class_category,
    nullif(trim(CASE WHEN coalesce(list_position(header, 'Assumed Taxability'), 0) > 0 THEN cells[list_position(header, 'Assumed Taxability')]
                     ELSE cells[nullif(list_position(header, 'Assumed_Taxability'), 0)] END, E' \t\n\r' || chr(160)), '') AS t,
    nullif(trim(CASE WHEN coalesce(list_position(header, 'Rule Code'), 0) > 0 THEN cells[list_position(header, 'Rule Code')]
                     ELSE cells[nullif(list_position(header, 'Rule_Code'), 0)] END, E' \t\n\r' || chr(160)), '') AS rule_code,
    nullif(trim(CASE WHEN coalesce(list_position(header, 'Class Notes'), 0) > 0 THEN cells[list_position(header, 'Class Notes')]
                     ELSE cells[nullif(list_position(header, 'Class_Notes'), 0)] END, E' \t\n\r' || chr(160)), '') AS class_notes,
    nullif(trim(CASE WHEN coalesce(list_position(header, 'Tax Class Version'), 0) > 0 THEN cells[list_position(header, 'Tax Class Version')]
                     ELSE cells[nullif(list_position(header, 'Tax_Class_Version'), 0)] END, E' \t\n\r' || chr(160)), '') AS tax_class_version
  FROM b
)
SELECT DISTINCT class_category,
  CASE WHEN t IS NOT NULL THEN array_to_string(list_transform(range(1, length(t) + 1), lambda i:
    CASE WHEN i = 1 OR NOT regexp_matches(substr(t, i - 1, 1), '\p{L}') THEN upper(substr(t, i, 1)) ELSE lower(substr(t, i, 1)) END), '')
  END AS assumed_taxability,
  rule_code, class_notes, tax_class_version, file_name AS source_file, sheet_name AS source_sheet
FROM pick
WHERE coalesce(class_category, t, rule_code, class_notes, tax_class_version) IS NOT NULL
