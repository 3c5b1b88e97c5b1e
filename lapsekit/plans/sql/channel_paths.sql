-- Two and three channels used one after another on different days before the latest test anchor, with the churn behind each order.
WITH l AS (SELECT client_id, CAST(date_order AS DATE) AS day, order_channel AS ch FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL),
a AS (SELECT max(day) AS M, CAST(max(day) - INTERVAL 60 DAY AS DATE) AS T FROM l),
w AS (SELECT l.* FROM l, a WHERE day >= CAST(T - INTERVAL 60 DAY AS DATE) AND day < T),
act AS (SELECT DISTINCT client_id FROM l, a WHERE day >= T AND day <= M),
pop AS (SELECT DISTINCT w.client_id, act.client_id IS NULL AS churn FROM w LEFT JOIN act ON w.client_id = act.client_id),
u AS (SELECT DISTINCT * FROM w WHERE ch IN ('at the store', 'by phone', 'online', 'sales rep visit', 'other')),
two AS (SELECT DISTINCT x.client_id, x.ch || ' > ' || y.ch AS path FROM u x JOIN u y ON x.client_id = y.client_id AND y.day > x.day),
three AS (SELECT DISTINCT x.client_id, x.ch || ' > ' || y.ch || ' > ' || z.ch AS path
          FROM u x JOIN u y ON x.client_id = y.client_id AND y.day > x.day JOIN u z ON y.client_id = z.client_id AND z.day > y.day)
SELECT path, count(*) AS clients, count(*) FILTER (churn) AS churned, count(*) FILTER (churn) / count(*) AS churn_rate
FROM (SELECT * FROM two UNION ALL SELECT * FROM three) s JOIN pop ON s.client_id = pop.client_id GROUP BY path
