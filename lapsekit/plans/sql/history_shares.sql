-- Window totals over history totals for the latest test population, as separate joins.
WITH l AS (SELECT CAST(date_order AS DATE) AS day, * FROM order_lines WHERE client_id IS NOT NULL AND sales_net > 0),
a AS (SELECT CAST(max(day) - INTERVAL 60 DAY AS DATE) AS anchor FROM l),
w AS (SELECT client_id, sum(sales_net) AS s, sum(coalesce(quantity, 0)) AS q, count(*) AS n
      FROM l, a WHERE day >= CAST(a.anchor - INTERVAL 60 DAY AS DATE) AND day < a.anchor GROUP BY 1),
h AS (SELECT client_id, sum(sales_net) AS s, sum(coalesce(quantity, 0)) AS q, count(*) AS n
      FROM l, a WHERE day < a.anchor GROUP BY 1)
SELECT w.client_id,
       CAST(h.s AS DECIMAL(28,4)) AS hist_sales_net, CAST(h.q AS BIGINT) AS hist_quantity, CAST(h.n AS BIGINT) AS hist_lines,
       CAST(w.s AS DOUBLE) / nullif(CAST(h.s AS DOUBLE), 0) AS perc_sales_net,
       CAST(w.q AS DOUBLE) / nullif(CAST(h.q AS DOUBLE), 0) AS perc_quantity,
       CAST(w.n AS DOUBLE) / nullif(CAST(h.n AS DOUBLE), 0) AS perc_nr_orders
FROM w JOIN h ON w.client_id = h.client_id
