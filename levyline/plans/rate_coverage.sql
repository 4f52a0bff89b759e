-- input: component_fact
SELECT jurisdiction_code, txn_date, count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS sales
FROM fact WHERE no_rate GROUP BY jurisdiction_code, txn_date
