-- input: _sheet_rows
WITH b AS (
  SELECT file_name, row_no,
    nullif(trim(cells[nullif(list_position(header, 'jurisdiction_code'), 0)], E' \t\n\r' || chr(160)), '') AS jurisdiction_code,
    nullif(trim(cells[nullif(list_position(header, 'component'), 0)], E' \t\n\r' || chr(160)), '') AS component,
    trim(cells[nullif(list_position(header, 'rate'), 0)], E' \t\n\r' || chr(160)) AS rate_t,
    trim(cells[nullif(list_position(header, 'rate_effective_from'), 0)], E' \t\n\r' || chr(160)) AS from_t,
    trim(cells[nullif(list_position(header, 'rate_effective_to'), 0)], E' \t\n\r' || chr(160)) AS to_t
  FROM sheet_rows WHERE logical_table = 'rates'
)
SELECT file_name AS source_file, CAST(row_no AS INTEGER) AS row_no, jurisdiction_code, component,
  CASE WHEN regexp_full_match(rate_t, '-?[0-9]*\.?[0-9]+') THEN TRY_CAST(rate_t AS DECIMAL(9,6)) END AS rate,
  CASE WHEN regexp_full_match(from_t, '[0-9]{1,7}') THEN CAST(DATE '1899-12-30' + CAST(from_t AS INTEGER) AS DATE)
       WHEN regexp_full_match(from_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(from_t, '%Y-%m-%d')::DATE END AS rate_effective_from,
  CASE WHEN regexp_full_match(to_t, '[0-9]{1,7}') THEN CAST(DATE '1899-12-30' + CAST(to_t AS INTEGER) AS DATE)
       WHEN regexp_full_match(to_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(to_t, '%Y-%m-%d')::DATE END AS rate_effective_to
FROM b
