-- Buyers, revenue and returns per product before the latest test anchor, and how buyers churn against all other clients.
WITH l AS (SELECT client_id, CAST(date_order AS DATE) AS day, product_id, sales_net FROM order_lines WHERE client_id IS NOT NULL),
a AS (SELECT max(day) AS M, CAST(max(day) - INTERVAL 60 DAY AS DATE) AS T FROM l WHERE sales_net > 0),
act AS (SELECT DISTINCT client_id FROM l, a WHERE sales_net > 0 AND day >= T AND day <= M),
pop AS (SELECT DISTINCT l.client_id, act.client_id IS NULL AS churn FROM a, l LEFT JOIN act ON l.client_id = act.client_id
        WHERE sales_net > 0 AND day >= CAST(T - INTERVAL 60 DAY AS DATE) AND day < T),
k AS (SELECT l.*, churn FROM a, l JOIN pop ON l.client_id = pop.client_id WHERE day < T AND product_id IS NOT NULL),
c AS (SELECT product_id, client_id, churn, count(DISTINCT CASE WHEN sales_net > 0 THEN day END) AS days, count(*) FILTER (sales_net > 0) AS buys,
             count(*) FILTER (sales_net < 0) AS backs, sum(sales_net) FILTER (sales_net > 0) AS s FROM k GROUP BY 1, 2, 3),
p AS (SELECT product_id, count(*) FILTER (days > 0) AS buyers, count(*) FILTER (days > 1) AS repeat_buyers, CAST(sum(buys) AS BIGINT) AS purchase_lines,
             CAST(sum(backs) AS BIGINT) AS return_lines, CAST(sum(s) AS DECIMAL(28,4)) AS revenue, count(*) FILTER (days > 0 AND churn) AS churned_buyers
      FROM c GROUP BY 1),
t AS (SELECT count(*) AS n, count(*) FILTER (churn) AS lost FROM pop)
SELECT p.*, churned_buyers / buyers AS churn_rate, CASE WHEN n > buyers THEN (lost - churned_buyers) / (n - buyers) END AS other_churn_rate
FROM p, t WHERE buyers > 0
