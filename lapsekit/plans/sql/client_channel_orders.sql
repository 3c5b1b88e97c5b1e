-- Orders, purchase lines and their value per client and channel.
WITH o AS (SELECT client_id, order_channel, order_id, count(*) AS n, sum(sales_net) AS s, min(date_order) AS lo, max(date_order) AS hi
           FROM numbered_lines WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT client_id, order_channel, count(*) AS orders, CAST(sum(n) AS BIGINT) AS purchase_lines, CAST(sum(s) AS DECIMAL(28,4)) AS sales_net,
       CAST(max(s) AS DECIMAL(28,4)) AS largest_order, CAST(min(lo) AS DATE) AS first_day, CAST(max(hi) AS DATE) AS last_day
FROM o GROUP BY 1, 2
