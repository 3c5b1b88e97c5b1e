-- First and last purchase day, distinct purchase days and purchase lines per client.
SELECT client_id, min(CAST(date_order AS DATE)) AS first_purchase, max(CAST(date_order AS DATE)) AS last_purchase,
       CAST(count(DISTINCT CAST(date_order AS DATE)) AS BIGINT) AS purchase_days, CAST(count(*) AS BIGINT) AS purchase_lines
FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY 1
