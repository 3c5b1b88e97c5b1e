-- Share of waits for the next purchase day that outlast each length; waits still open are cut off at the last purchase day.
WITH d AS (SELECT DISTINCT client_id, CAST(date_order AS DATE) AS day FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL),
m AS (SELECT max(day) AS M FROM d),
w AS (SELECT day, lead(day) OVER (PARTITION BY client_id ORDER BY day) AS next FROM d),
l AS (SELECT coalesce(next, m.M) - day AS idle_days, next IS NOT NULL AS ended FROM w, m),
c AS (SELECT idle_days, (SELECT count(*) FROM l b WHERE b.idle_days >= a.idle_days) AS waiting, count(*) AS bought_again
      FROM l a WHERE ended GROUP BY idle_days)
SELECT idle_days, waiting, bought_again,
       product(1 - bought_again / waiting) OVER (ORDER BY idle_days ROWS UNBOUNDED PRECEDING) AS still_idle FROM c
