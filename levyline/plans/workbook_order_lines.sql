-- input: _sheet_rows
WITH b AS (
  SELECT file_name, sheet_name, row_no,
    trim(coalesce(cells[nullif(list_position(header, 'txn_date'), 0)],
         CASE WHEN list_position(header, 'txn_date') IS NULL OR list_position(header, 'txn_date') = 0 THEN
           coalesce(cells[nullif(list_position(header, 'timestamp'), 0)],
                    CASE WHEN coalesce(list_position(header, 'timestamp'), 0) = 0 THEN cells[nullif(list_position(header, 'date'), 0)] END)
         END), E' \t\n\r' || chr(160)) AS d,
    nullif(trim(CASE WHEN coalesce(list_position(header, 'device_number'), 0) > 0 THEN cells[list_position(header, 'device_number')]
                     ELSE cells[nullif(list_position(header, 'device'), 0)] END, E' \t\n\r' || chr(160)), '') AS device_id,
    nullif(trim(cells[nullif(list_position(header, 'sku'), 0)], E' \t\n\r' || chr(160)), '') AS sku,
    trim(cells[nullif(list_position(header, 'net_sales'), 0)], E' \t\n\r' || chr(160)) AS a,
    upper(trim(cells[nullif(list_position(header, 'txn_status'), 0)], E' \t\n\r' || chr(160))) AS st
  FROM sheet_rows WHERE logical_table = 'orders'
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[0-9]{1,7}') THEN CAST(DATE '1899-12-30' + CAST(d AS INTEGER) AS DATE)
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')::DATE
         WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y')::DATE END AS txn_date,
    CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(a AS DECIMAL(18,2)) END AS amt
  FROM b
)
SELECT file_name AS source_file, sheet_name AS source_sheet, CAST(row_no AS INTEGER) AS row_no, txn_date, device_id, sku,
  coalesce(amt, CAST(0 AS DECIMAL(18,2))) AS amount,
  coalesce(st IN ('PAID', 'APPROVED', 'SUCCESSFUL CHARGE'), false) AS status_ok,
  txn_date IS NULL AS bad_date, amt IS NULL AS bad_amount
FROM t
