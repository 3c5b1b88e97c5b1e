-- Clients by month of first purchase and the share of each cohort buying in every later month.
WITH m AS (SELECT DISTINCT client_id, date_trunc('month', CAST(date_order AS DATE)) AS month
           FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL),
f AS (SELECT client_id, min(month) AS cohort_month FROM m GROUP BY 1),
a AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since,
             count(*) AS active_clients
      FROM m JOIN f ON m.client_id = f.client_id GROUP BY 1, 2),
s AS (SELECT cohort_month, active_clients AS n FROM a WHERE months_since = 0)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.months_since, CAST(s.n AS BIGINT) AS cohort_clients,
       CAST(a.active_clients AS BIGINT) AS active_clients, CAST(a.active_clients AS DOUBLE) / s.n AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
