-- Typed order lines with parse flags, one per (source_file, row_no).
WITH raw AS (SELECT DISTINCT ON (source_file, row_no) * FROM order_details),
t AS (
  SELECT *, trim(txn_date, E' \t\n\r' || chr(160)) AS d, trim(net_sales, E' \t\n\r' || chr(160)) AS a, trim(qty, E' \t\n\r' || chr(160)) AS q FROM raw
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')::DATE
         WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y')::DATE END AS day,
    CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(a AS DECIMAL(18,2)) END AS amt
  FROM t
)
SELECT source_file, row_no, day AS txn_date,
  nullif(trim(device_number, E' \t\n\r' || chr(160)), '') AS device_id,
  nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku,
  product_desc AS description,
  CASE WHEN regexp_full_match(q, '-?[0-9]+(\.[0-9]{1,3})?') THEN CAST(q AS DECIMAL(12,3)) END AS qty,
  coalesce(amt, CAST(0 AS DECIMAL(18,2))) AS amount,
  txn_status,
  coalesce(upper(trim(txn_status, E' \t\n\r' || chr(160))) IN ('PAID', 'APPROVED', 'SUCCESSFUL CHARGE'), false) AS status_ok,
  day IS NULL AS bad_date,
  amt IS NULL AS bad_amount,
  CASE WHEN day IS NOT NULL THEN CAST(year(day) AS VARCHAR) || '_Q' || CAST(quarter(day) AS VARCHAR) END AS filing_period
FROM typed
