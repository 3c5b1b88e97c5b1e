-- Order lines failing each data-quality check; repeated rows counted per group of identical rows.
WITH t AS (SELECT count(*) AS n FROM order_lines),
g AS (SELECT count(*) AS k FROM order_lines GROUP BY date_order, date_invoice, product_id, client_id, sales_net, quantity, order_channel, branch_id),
c AS (
  SELECT 'null_client_id' AS check, count(*) FILTER (WHERE client_id IS NULL) AS f FROM order_lines
  UNION ALL SELECT 'null_sales_net', count(*) FILTER (WHERE sales_net IS NULL) FROM order_lines
  UNION ALL SELECT 'zero_sales_net', count(*) FILTER (WHERE sales_net = 0) FROM order_lines
  UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_lines
  UNION ALL SELECT 'null_channel', count(*) FILTER (WHERE order_channel IS NULL) FROM order_lines
  UNION ALL SELECT 'off_list_channel', count(*) FILTER (WHERE order_channel IS NOT NULL AND order_channel NOT IN ('at the store', 'by phone', 'online', 'sales rep visit', 'other')) FROM order_lines
  UNION ALL SELECT 'time_of_day', count(*) FILTER (WHERE date_order <> CAST(CAST(date_order AS DATE) AS TIMESTAMP)) FROM order_lines
  UNION ALL SELECT 'null_invoice', count(*) FILTER (WHERE date_invoice IS NULL) FROM order_lines
  UNION ALL SELECT 'invoice_before_order', count(*) FILTER (WHERE CAST(date_invoice AS DATE) < CAST(date_order AS DATE)) FROM order_lines
  UNION ALL SELECT 'repeated_row', (SELECT coalesce(sum(k - 1), 0) FROM g)
)
SELECT c.check, CAST(c.f AS BIGINT) AS failing_lines, CAST(c.f AS DOUBLE) / nullif(t.n, 0) AS share FROM c, t
