-- Position, name, type and non-null count of every order-line column.
SELECT * FROM (VALUES
  (1, 'date_order', 'timestamp_ntz', (SELECT count(date_order) FROM order_lines)),
  (2, 'date_invoice', 'timestamp_ntz', (SELECT count(date_invoice) FROM order_lines)),
  (3, 'product_id', 'bigint', (SELECT count(product_id) FROM order_lines)),
  (4, 'client_id', 'bigint', (SELECT count(client_id) FROM order_lines)),
  (5, 'sales_net', 'decimal(18,4)', (SELECT count(sales_net) FROM order_lines)),
  (6, 'quantity', 'bigint', (SELECT count(quantity) FROM order_lines)),
  (7, 'order_channel', 'string', (SELECT count(order_channel) FROM order_lines)),
  (8, 'branch_id', 'bigint', (SELECT count(branch_id) FROM order_lines))
) v(position, column_name, data_type, non_null), (SELECT CAST(count(*) AS BIGINT) AS rows FROM order_lines)
