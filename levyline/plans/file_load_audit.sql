-- input: conform_order_lines
WITH landed AS (SELECT file_name, max(modified_at) AS modified_at FROM landed_files GROUP BY file_name),
raw_rows AS (SELECT source_file, count(*) AS n FROM order_details GROUP BY source_file),
q AS (
  SELECT l.*, CAST(timezone('UTC', m.modified_at) AS DATE) AS landed_day,
    CASE WHEN l.filing_period IS NOT NULL THEN
      CAST(make_date(CAST(substr(l.filing_period, 1, 4) AS INTEGER), CAST(substr(l.filing_period, 7, 1) AS INTEGER) * 3 - 2, 1)
           + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) END AS period_end
  FROM lines l LEFT JOIN landed m ON m.file_name = l.source_file
)
SELECT q.source_file, count(*) AS lines, count(*) FILTER (WHERE status_ok) AS paid_lines,
  count(*) FILTER (WHERE bad_date) AS bad_dates, count(*) FILTER (WHERE bad_amount) AS bad_amounts,
  min(txn_date) AS min_date, max(txn_date) AS max_date,
  count(*) FILTER (WHERE landed_day > period_end + INTERVAL 30 DAY) AS late_lines,
  max(r.n) - count(*) AS repeated_rows
FROM q JOIN raw_rows r USING (source_file)
GROUP BY q.source_file
