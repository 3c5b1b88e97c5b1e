-- Probability that a churned client scores above a retained one, ties counting half (pairwise).
WITH l AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net FROM order_lines WHERE client_id IS NOT NULL),
m AS (SELECT max(day) AS M FROM l WHERE sales_net > 0),
a AS (SELECT CAST(M - INTERVAL 60 DAY AS DATE) AS T, M FROM m),
pop AS (SELECT DISTINCT l.client_id FROM l, a
        WHERE l.sales_net > 0 AND l.day >= CAST(a.T - INTERVAL 60 DAY AS DATE) AND l.day < a.T),
act AS (SELECT DISTINCT l.client_id FROM l, a WHERE l.sales_net > 0 AND l.day >= a.T AND l.day <= a.M),
snap AS (SELECT pop.client_id, act.client_id IS NULL AS churn,
                ((pop.client_id * 37) % 100 + 0.5) / 100 AS preds
         FROM pop LEFT JOIN act ON pop.client_id = act.client_id),
pos AS (SELECT preds FROM snap WHERE churn), neg AS (SELECT preds FROM snap WHERE NOT churn),
pc AS (SELECT count(*) AS P FROM pos), nc AS (SELECT count(*) AS N FROM neg),
pairs AS (SELECT sum(CASE WHEN pos.preds > neg.preds THEN 1.0 WHEN pos.preds = neg.preds THEN 0.5 ELSE 0.0 END) AS w FROM pos, neg)
SELECT CAST(pc.P AS BIGINT) AS positives, CAST(nc.N AS BIGINT) AS negatives,
  CASE WHEN pc.P > 0 AND nc.N > 0 THEN pairs.w / (pc.P * nc.N) END AS auroc FROM pc, nc, pairs
