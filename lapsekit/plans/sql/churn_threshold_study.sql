-- Clients and revenue beyond a 60-day mean purchase gap.
WITH d AS (SELECT DISTINCT client_id, CAST(date_order AS DATE) AS day
           FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL),
g AS (SELECT client_id, day, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM d),
cg AS (SELECT client_id, CAST(floor(avg(gap)) AS BIGINT) AS avg_time_purchase, count(*) AS n_days FROM g GROUP BY 1),
rev AS (SELECT client_id, sum(sales_net) AS revenue FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY 1),
gr AS (SELECT cg.client_id, cg.avg_time_purchase,
              coalesce(cg.avg_time_purchase, (SELECT max(avg_time_purchase) FROM cg)) AS gap_for_revenue,
              CAST(rev.revenue AS DECIMAL(28,4)) AS revenue
       FROM cg JOIN rev ON cg.client_id = rev.client_id),
th AS (SELECT * FROM (VALUES (60)) v(t)),
base AS (SELECT count(*) AS pc, count(avg_time_purchase) AS rb, sum(revenue) AS tr FROM gr)
SELECT CAST(th.t AS INTEGER) AS threshold, CAST(base.pc AS BIGINT) AS purchasing_clients, CAST(base.rb AS BIGINT) AS repeat_buyers,
  CAST((SELECT count(*) FROM gr WHERE avg_time_purchase > th.t) AS BIGINT) AS clients_beyond,
  CAST((SELECT count(*) FROM gr WHERE avg_time_purchase > th.t) AS DOUBLE) / nullif(base.rb, 0) AS client_share_beyond,
  CAST((SELECT count(*) FROM gr WHERE avg_time_purchase > th.t) AS DOUBLE) / nullif(base.rb, 0) * base.pc AS clients_beyond_estimate,
  CAST(coalesce((SELECT sum(revenue) FROM gr WHERE gap_for_revenue > th.t), 0) AS DECIMAL(28,4)) AS revenue_beyond,
  CAST(coalesce((SELECT sum(revenue) FROM gr WHERE gap_for_revenue > th.t), 0) AS DOUBLE) / nullif(CAST(base.tr AS DOUBLE), 0) AS revenue_share_beyond
FROM th, base
