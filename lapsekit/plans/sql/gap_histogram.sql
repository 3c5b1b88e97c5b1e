-- 100 equal-width bins of repeat buyers' floored mean gaps, by interval membership.
WITH d AS (SELECT DISTINCT client_id, CAST(date_order AS DATE) AS day
           FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL),
g AS (SELECT client_id, day, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM d),
cg AS (SELECT client_id, CAST(floor(avg(gap)) AS BIGINT) AS avg_time_purchase, count(*) AS n_days FROM g GROUP BY 1),
rev AS (SELECT client_id, sum(sales_net) AS revenue FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY 1),
gr AS (SELECT cg.client_id, cg.avg_time_purchase,
              coalesce(cg.avg_time_purchase, (SELECT max(avg_time_purchase) FROM cg)) AS gap_for_revenue,
              CAST(rev.revenue AS DECIMAL(28,4)) AS revenue
       FROM cg JOIN rev ON cg.client_id = rev.client_id),
b AS (SELECT CAST(min(avg_time_purchase) AS DOUBLE) AS lo0, CAST(max(avg_time_purchase) AS DOUBLE) AS hi0 FROM cg),
bb AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b WHERE lo0 IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 100) AS lower, lo + (i + 1) * ((hi - lo) / 100) AS upper, hi FROM bb, range(100) t(i))
SELECT bins.bin, bins.lower, bins.upper,
  CAST((SELECT count(*) FROM cg WHERE cg.avg_time_purchase >= bins.lower AND (cg.avg_time_purchase < bins.upper OR (bins.bin = 99 AND cg.avg_time_purchase <= bins.hi))) AS BIGINT) AS clients
FROM bins
