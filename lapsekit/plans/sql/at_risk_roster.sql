-- Days idle at the last purchase day against each client's floored mean gap.
WITH d AS (SELECT DISTINCT client_id, CAST(date_order AS DATE) AS day
           FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL),
g AS (SELECT client_id, day, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM d),
cg AS (SELECT client_id, CAST(floor(avg(gap)) AS BIGINT) AS avg_time_purchase, count(*) AS n_days FROM g GROUP BY 1),
rev AS (SELECT client_id, sum(sales_net) AS revenue FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY 1),
gr AS (SELECT cg.client_id, cg.avg_time_purchase,
              coalesce(cg.avg_time_purchase, (SELECT max(avg_time_purchase) FROM cg)) AS gap_for_revenue,
              CAST(rev.revenue AS DECIMAL(28,4)) AS revenue
       FROM cg JOIN rev ON cg.client_id = rev.client_id),
lp AS (SELECT client_id, max(day) AS last_purchase FROM d GROUP BY 1),
m AS (SELECT max(day) AS M FROM d)
SELECT lp.client_id, lp.last_purchase, CAST(m.M - lp.last_purchase AS INTEGER) AS days_idle, cg.avg_time_purchase,
       (m.M - lp.last_purchase) > 60 AS idle_over_60, (m.M - lp.last_purchase) > cg.avg_time_purchase AS overdue
FROM lp JOIN cg ON lp.client_id = cg.client_id, m
