-- Floored mean of consecutive gaps before the latest test anchor, computed with lag.
WITH l AS (SELECT CAST(date_order AS DATE) AS day, client_id FROM order_lines WHERE client_id IS NOT NULL AND sales_net > 0),
a AS (SELECT CAST(max(day) - INTERVAL 60 DAY AS DATE) AS anchor FROM l),
d AS (SELECT DISTINCT client_id, day FROM l, a WHERE day < a.anchor),
g AS (SELECT client_id, day, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM d)
SELECT client_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS purchase_days,
       CAST(floor(avg(gap)) AS BIGINT) AS avg_time_purchase
FROM g GROUP BY client_id
