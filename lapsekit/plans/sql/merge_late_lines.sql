-- Order lines plus every late row from the first delivery of its batch.
SELECT CAST(NULL AS BIGINT) AS batch_id, date_order, date_invoice, product_id, client_id, sales_net, quantity,
       order_channel, branch_id
FROM order_lines
UNION ALL
SELECT l.batch_id, l.date_order, l.date_invoice, l.product_id, l.client_id, l.sales_net, l.quantity,
       l.order_channel, l.branch_id
FROM late_lines l
JOIN (SELECT batch_id, min(received_at) AS r FROM late_lines GROUP BY 1) f
  ON l.batch_id = f.batch_id AND l.received_at = f.r
