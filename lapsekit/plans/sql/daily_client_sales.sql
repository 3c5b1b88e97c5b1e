-- Purchase lines summed per calendar day and client.
SELECT CAST(date_order AS DATE) AS date_order, client_id,
       CAST(sum(sales_net) AS DECIMAL(28,4)) AS sales_net,
       CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS quantity,
       CAST(count(*) FILTER (WHERE order_channel = 'at the store') AS BIGINT) AS ch_at_the_store,
       CAST(count(*) FILTER (WHERE order_channel = 'by phone') AS BIGINT) AS ch_by_phone,
       CAST(count(*) FILTER (WHERE order_channel = 'online') AS BIGINT) AS ch_online,
       CAST(count(*) FILTER (WHERE order_channel = 'sales rep visit') AS BIGINT) AS ch_sales_rep_visit,
       CAST(count(*) FILTER (WHERE order_channel = 'other') AS BIGINT) AS ch_other,
       CAST(count(*) AS BIGINT) AS nr_orders
FROM order_lines
WHERE sales_net > 0 AND client_id IS NOT NULL
GROUP BY 1, 2
