-- The 30 most frequent branches, clients and products by line count.
SELECT * FROM (SELECT 'branch_id' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, branch_id) AS INTEGER) AS rank,
  branch_id AS value, CAST(count(*) AS BIGINT) AS lines FROM order_lines WHERE branch_id IS NOT NULL GROUP BY branch_id) WHERE rank <= 30 UNION ALL
SELECT * FROM (SELECT 'client_id' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, client_id) AS INTEGER) AS rank,
  client_id AS value, CAST(count(*) AS BIGINT) AS lines FROM order_lines WHERE client_id IS NOT NULL GROUP BY client_id) WHERE rank <= 30 UNION ALL
SELECT * FROM (SELECT 'product_id' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank,
  product_id AS value, CAST(count(*) AS BIGINT) AS lines FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id) WHERE rank <= 30
