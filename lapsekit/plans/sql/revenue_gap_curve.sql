-- Cumulative revenue and its share by floored mean gap, one-time buyers at the largest gap.
WITH d AS (SELECT DISTINCT client_id, CAST(date_order AS DATE) AS day
           FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL),
g AS (SELECT client_id, day, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM d),
cg AS (SELECT client_id, CAST(floor(avg(gap)) AS BIGINT) AS avg_time_purchase, count(*) AS n_days FROM g GROUP BY 1),
rev AS (SELECT client_id, sum(sales_net) AS revenue FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY 1),
gr AS (SELECT cg.client_id, cg.avg_time_purchase,
              coalesce(cg.avg_time_purchase, (SELECT max(avg_time_purchase) FROM cg)) AS gap_for_revenue,
              CAST(rev.revenue AS DECIMAL(28,4)) AS revenue
       FROM cg JOIN rev ON cg.client_id = rev.client_id),
r AS (SELECT gap_for_revenue AS gap_days, sum(revenue) AS revenue FROM gr WHERE gap_for_revenue IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(revenue) AS t FROM r)
SELECT r.gap_days, CAST(r.revenue AS DECIMAL(28,4)) AS revenue,
       CAST((SELECT sum(revenue) FROM r r2 WHERE r2.gap_days <= r.gap_days) AS DECIMAL(28,4)) AS cumulative_revenue,
       CAST((SELECT sum(revenue) FROM r r2 WHERE r2.gap_days <= r.gap_days) AS DOUBLE) / nullif(CAST(tot.t AS DOUBLE), 0) AS cumulative_share
FROM r, tot
