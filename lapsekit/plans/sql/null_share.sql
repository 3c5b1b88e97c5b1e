-- Fraction of missing values per order-line column.
SELECT 'date_order' AS column_name, CAST(count(*) FILTER (WHERE date_order IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM order_lines UNION ALL
SELECT 'date_invoice' AS column_name, CAST(count(*) FILTER (WHERE date_invoice IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM order_lines UNION ALL
SELECT 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM order_lines UNION ALL
SELECT 'client_id' AS column_name, CAST(count(*) FILTER (WHERE client_id IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM order_lines UNION ALL
SELECT 'sales_net' AS column_name, CAST(count(*) FILTER (WHERE sales_net IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM order_lines UNION ALL
SELECT 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM order_lines UNION ALL
SELECT 'order_channel' AS column_name, CAST(count(*) FILTER (WHERE order_channel IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM order_lines UNION ALL
SELECT 'branch_id' AS column_name, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM order_lines
