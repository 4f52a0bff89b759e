-- input: _sheet_rows
WITH b AS (
  SELECT file_name, row_no,
    nullif(trim(cells[nullif(list_position(header, 'device_number'), 0)], E' \t\n\r' || chr(160)), '') AS device_number,
    nullif(trim(cells[nullif(list_position(header, 'jurisdiction_code'), 0)], E' \t\n\r' || chr(160)), '') AS jurisdiction_code,
    nullif(trim(cells[nullif(list_position(header, 'zip'), 0)], E' \t\n\r' || chr(160)), '') AS zip,
    nullif(trim(cells[nullif(list_position(header, 'jurisdiction_name'), 0)], E' \t\n\r' || chr(160)), '') AS jurisdiction_name
  FROM sheet_rows WHERE logical_table = 'machine_map'
),
known AS (SELECT DISTINCT nullif(trim(device_id, E' \t\n\r' || chr(160)), '') AS d FROM machine_map)
SELECT file_name AS source_file, CAST(row_no AS INTEGER) AS row_no, device_number, jurisdiction_code, zip, jurisdiction_name,
  coalesce(device_number IN (SELECT d FROM known WHERE d IS NOT NULL), false) AS matches_map,
  coalesce(CASE WHEN length(device_number) >= 9 THEN device_number ELSE lpad(device_number, 9, '0') END
           IN (SELECT d FROM known WHERE d IS NOT NULL), false) AS matches_padded
FROM b
