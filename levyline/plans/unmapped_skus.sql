-- input: component_fact
SELECT sku, count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS sales FROM fact WHERE no_class GROUP BY sku
