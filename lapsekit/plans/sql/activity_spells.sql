-- Bursts of buying, split where a client bought nothing for more than 60 days.
WITH d AS (SELECT client_id, CAST(date_order AS DATE) AS day, count(*) AS n, sum(sales_net) AS s FROM order_lines
           WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT max(day) AS M FROM d),
g AS (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY client_id ORDER BY day) <= 60 THEN 0 ELSE 1 END AS starts FROM d),
n AS (SELECT *, sum(starts) OVER (PARTITION BY client_id ORDER BY day) AS spell FROM g),
p AS (SELECT client_id, spell, min(day) AS first_day, max(day) AS last_day, count(*) AS purchase_days, sum(n) AS purchase_lines, sum(s) AS revenue
      FROM n GROUP BY 1, 2),
f AS (SELECT *, lead(first_day) OVER (PARTITION BY client_id ORDER BY spell) AS after FROM p)
SELECT client_id, CAST(spell AS INTEGER) AS spell, first_day, last_day, purchase_days, CAST(purchase_lines AS BIGINT) AS purchase_lines,
       CAST(revenue AS DECIMAL(28,4)) AS revenue, coalesce(after, m.M) - last_day AS idle_days,
       CASE WHEN after IS NOT NULL THEN 'returned' WHEN m.M - last_day > 60 THEN 'lapsed' ELSE 'active' END AS outcome
FROM f, m
