-- Typed vendor export lines, one per (source_file, row_no).
WITH raw AS (SELECT DISTINCT ON (source_file, row_no) * FROM device_exports),
t AS (
  SELECT *, trim(timestamp, E' \t\n\r' || chr(160)) AS ts_text,
    trim(extended_price, E' \t\n\r' || chr(160)) AS ext_t, trim(unit_price, E' \t\n\r' || chr(160)) AS unit_t,
    trim(discount, E' \t\n\r' || chr(160)) AS disc_t, trim(qty, E' \t\n\r' || chr(160)) AS qty_t, trim(tax_collected, E' \t\n\r' || chr(160)) AS tax_t
  FROM raw
),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
           THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%SZ')
         WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS sale_ts,
    CASE WHEN regexp_full_match(ext_t, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(ext_t AS DECIMAL(18,2)) END AS ext,
    CASE WHEN regexp_full_match(unit_t, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(unit_t AS DECIMAL(18,2)) END AS unit,
    CASE WHEN disc_t IS NULL OR disc_t = '' THEN CAST(0 AS DECIMAL(18,2))
         WHEN regexp_full_match(disc_t, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(disc_t AS DECIMAL(18,2)) END AS disc,
    CASE WHEN regexp_full_match(qty_t, '-?[0-9]+(\.[0-9]{1,3})?') THEN CAST(qty_t AS DECIMAL(12,3)) END AS q,
    CASE WHEN regexp_full_match(tax_t, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(tax_t AS DECIMAL(18,2)) END AS tax
  FROM t
),
g AS (
  SELECT *, coalesce(ext, CAST(round_even(q * unit - disc, 2) AS DECIMAL(18,2))) AS gross_or_null,
    (coalesce(ext_t, '') <> '' AND ext IS NULL) OR (coalesce(qty_t, '') <> '' AND q IS NULL)
      OR (coalesce(unit_t, '') <> '' AND unit IS NULL) OR (coalesce(disc_t, '') <> '' AND disc IS NULL) AS bad_text
  FROM v
)
SELECT source_file, row_no,
  nullif(trim(device_id, E' \t\n\r' || chr(160)), '') AS device_id,
  nullif(trim(sku, E' \t\n\r' || chr(160)), '') AS sku,
  nullif(trim(gtin, E' \t\n\r' || chr(160)), '') AS gtin,
  sale_ts,
  coalesce(CAST(timezone('America/Denver', timezone('UTC', sale_ts)) AS DATE),
           CASE WHEN regexp_full_match(trim(order_date, E' \t\n\r' || chr(160)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(order_date, E' \t\n\r' || chr(160)), '%Y-%m-%d')::DATE END) AS local_date,
  q AS qty,
  coalesce(gross_or_null, CAST(0 AS DECIMAL(18,2))) AS gross,
  tax AS tax_collected,
  upper(nullif(trim(class_label_raw, E' \t\n\r' || chr(160)), '')) AS class_label,
  gross_or_null IS NULL AND bad_text AS bad_amount
FROM g
