-- Cumulative share of repeat buyers by floored mean gap.
WITH d AS (SELECT DISTINCT client_id, CAST(date_order AS DATE) AS day
           FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL),
g AS (SELECT client_id, day, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM d),
cg AS (SELECT client_id, CAST(floor(avg(gap)) AS BIGINT) AS avg_time_purchase, count(*) AS n_days FROM g GROUP BY 1),
rev AS (SELECT client_id, sum(sales_net) AS revenue FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY 1),
gr AS (SELECT cg.client_id, cg.avg_time_purchase,
              coalesce(cg.avg_time_purchase, (SELECT max(avg_time_purchase) FROM cg)) AS gap_for_revenue,
              CAST(rev.revenue AS DECIMAL(28,4)) AS revenue
       FROM cg JOIN rev ON cg.client_id = rev.client_id)
SELECT a.avg_time_purchase AS gap_days, CAST(count(*) AS BIGINT) AS clients,
       CAST((SELECT count(*) FROM cg b WHERE b.avg_time_purchase <= a.avg_time_purchase) AS DOUBLE)
         / (SELECT count(*) FROM cg WHERE avg_time_purchase IS NOT NULL) AS cumulative_share
FROM cg a WHERE a.avg_time_purchase IS NOT NULL GROUP BY 1
