-- Logical source of each landed file.
SELECT file_id, file_path,
  CASE WHEN lower(file_name) LIKE '~$%' THEN NULL
       WHEN lower(file_name) LIKE 'order details\_%' ESCAPE '\' AND lower(file_name) LIKE '%.csv' THEN 'order_details'
       WHEN lower(file_name) LIKE 'device sales ranking details\_%' ESCAPE '\' AND lower(file_name) LIKE '%.csv' THEN 'device_export'
       WHEN lower(file_path) LIKE '%/\_refs/%' ESCAPE '\' AND lower(file_name) LIKE '%.xlsx' THEN 'reference_workbook'
       WHEN lower(file_name) LIKE 'order details\_%' ESCAPE '\' AND lower(file_name) LIKE '%.xlsx' THEN 'order_workbook' END AS source,
  CASE WHEN lower(file_name) LIKE '~$%' THEN 'lock_file'
       WHEN (lower(file_name) LIKE 'order details\_%' ESCAPE '\' AND lower(file_name) LIKE '%.csv')
         OR (lower(file_name) LIKE 'device sales ranking details\_%' ESCAPE '\' AND lower(file_name) LIKE '%.csv')
         OR (lower(file_path) LIKE '%/\_refs/%' ESCAPE '\' AND lower(file_name) LIKE '%.xlsx')
         OR (lower(file_name) LIKE 'order details\_%' ESCAPE '\' AND lower(file_name) LIKE '%.xlsx') THEN NULL
       ELSE 'unsupported_type' END AS skipped_reason
FROM landed_files
