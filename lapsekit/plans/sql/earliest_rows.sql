-- The ten earliest order lines, ordered by every column with nulls first.
SELECT CAST(row_number() OVER (ORDER BY date_order NULLS FIRST, date_invoice NULLS FIRST, product_id NULLS FIRST,
         client_id NULLS FIRST, sales_net NULLS FIRST, quantity NULLS FIRST, order_channel NULLS FIRST, branch_id NULLS FIRST) AS INTEGER) AS position,
       date_order, date_invoice, product_id, client_id, sales_net, quantity, order_channel, branch_id
FROM order_lines
ORDER BY position LIMIT 10
