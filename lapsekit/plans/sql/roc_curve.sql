-- ROC points of the stand-in score: origin, then each distinct score, intermediate steps dropped.
WITH l AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net FROM order_lines WHERE client_id IS NOT NULL),
m AS (SELECT max(day) AS M FROM l WHERE sales_net > 0),
a AS (SELECT CAST(M - INTERVAL 60 DAY AS DATE) AS T, M FROM m),
pop AS (SELECT DISTINCT l.client_id FROM l, a
        WHERE l.sales_net > 0 AND l.day >= CAST(a.T - INTERVAL 60 DAY AS DATE) AND l.day < a.T),
act AS (SELECT DISTINCT l.client_id FROM l, a WHERE l.sales_net > 0 AND l.day >= a.T AND l.day <= a.M),
snap AS (SELECT pop.client_id, act.client_id IS NULL AS churn,
                ((pop.client_id * 37) % 100 + 0.5) / 100 AS preds
         FROM pop LEFT JOIN act ON pop.client_id = act.client_id),
s AS (SELECT preds AS score, count(*) FILTER (WHERE churn) AS p, count(*) FILTER (WHERE NOT churn) AS n FROM snap GROUP BY 1),
tot AS (SELECT sum(p) AS P, sum(n) AS N FROM s),
c AS (SELECT score, p, n, sum(p) OVER w AS cp, sum(n) OVER w AS cn,
             lead(p) OVER (ORDER BY score DESC) AS np, lead(n) OVER (ORDER BY score DESC) AS nn,
             row_number() OVER (ORDER BY score DESC) AS step
      FROM s WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT * FROM c WHERE step = 1 OR np IS NULL OR p <> np OR n <> nn)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, CAST(0 AS DOUBLE) / nullif(tot.N, 0) AS fpr, CAST(0 AS DOUBLE) / nullif(tot.P, 0) AS tpr FROM tot
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), score, CAST(cn AS DOUBLE) / nullif(tot.N, 0), CAST(cp AS DOUBLE) / nullif(tot.P, 0)
FROM k, tot
