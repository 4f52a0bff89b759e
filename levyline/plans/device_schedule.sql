-- Trimmed, distinct placement rows with open ends filled.
SELECT DISTINCT nullif(trim(device_id, E' \t\n\r' || chr(160)), '') AS device_id,
  nullif(trim(jurisdiction_code, E' \t\n\r' || chr(160)), '') AS jurisdiction_code,
  nullif(trim(zip, E' \t\n\r' || chr(160)), '') AS zip,
  nullif(trim(jurisdiction_name, E' \t\n\r' || chr(160)), '') AS jurisdiction_name,
  coalesce(effective_from, DATE '0001-01-01') AS valid_from,
  coalesce(effective_to, DATE '9999-12-31') AS valid_to
FROM machine_map WHERE nullif(trim(device_id, E' \t\n\r' || chr(160)), '') IS NOT NULL
