-- Latest test snapshot size and churn rate for horizons of 30 to 120 days.
WITH l AS (SELECT CAST(date_order AS DATE) AS day, client_id FROM order_lines WHERE client_id IS NOT NULL AND sales_net > 0),
m AS (SELECT max(day) AS M FROM l),
hz AS (SELECT h, CAST(m.M - h * INTERVAL 1 DAY AS DATE) AS t, m.M FROM m, (VALUES (30), (45), (60), (90), (120)) v(h)),
pop AS (SELECT DISTINCT hz.h, l.client_id FROM hz JOIN l ON l.day >= CAST(hz.t - hz.h * INTERVAL 1 DAY AS DATE) AND l.day < hz.t),
act AS (SELECT DISTINCT hz.h, l.client_id FROM hz JOIN l ON l.day >= hz.t AND l.day <= hz.M)
SELECT CAST(hz.h AS INTEGER) AS horizon_days, hz.t AS test_anchor,
       CAST(count(pop.client_id) AS BIGINT) AS rows,
       CAST(count(pop.client_id) FILTER (WHERE act.client_id IS NULL) AS BIGINT) AS churned,
       CAST(count(pop.client_id) FILTER (WHERE act.client_id IS NULL) AS DOUBLE) / nullif(count(pop.client_id), 0) AS churn_rate
FROM hz LEFT JOIN pop ON pop.h = hz.h LEFT JOIN act ON act.h = pop.h AND act.client_id = pop.client_id
GROUP BY 1, 2
