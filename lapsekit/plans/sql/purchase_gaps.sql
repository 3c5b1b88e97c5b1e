-- Days since the previous purchase day of the same client.
WITH d AS (SELECT DISTINCT client_id, CAST(date_order AS DATE) AS purchase_day
           FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL)
SELECT client_id, purchase_day,
       CAST(purchase_day - lag(purchase_day) OVER (PARTITION BY client_id ORDER BY purchase_day) AS INTEGER) AS gap_days
FROM d
