-- Files whose distinct content rows are identical, compared as sorted text.
WITH rows_ AS (
  SELECT DISTINCT source_file, row_no, txn_date, device_number, sku, product_desc, qty, net_sales, txn_status
  FROM order_details
),
content AS (
  SELECT source_file, count(*) AS lines,
    string_agg(to_json(struct_pack(row_no, txn_date, device_number, sku, product_desc, qty, net_sales, txn_status))::VARCHAR,
               '|' ORDER BY to_json(struct_pack(row_no, txn_date, device_number, sku, product_desc, qty, net_sales, txn_status))::VARCHAR) AS body
  FROM rows_ GROUP BY source_file
)
SELECT a.source_file AS file_a, b.source_file AS file_b, a.lines
FROM content a JOIN content b ON a.body = b.body AND a.source_file < b.source_file
