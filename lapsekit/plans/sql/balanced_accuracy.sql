-- Balanced accuracy of the stand-in score at threshold 0.2.
WITH l AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net FROM order_lines WHERE client_id IS NOT NULL),
m AS (SELECT max(day) AS M FROM l WHERE sales_net > 0),
a AS (SELECT CAST(M - INTERVAL 60 DAY AS DATE) AS T, M FROM m),
pop AS (SELECT DISTINCT l.client_id FROM l, a
        WHERE l.sales_net > 0 AND l.day >= CAST(a.T - INTERVAL 60 DAY AS DATE) AND l.day < a.T),
act AS (SELECT DISTINCT l.client_id FROM l, a WHERE l.sales_net > 0 AND l.day >= a.T AND l.day <= a.M),
snap AS (SELECT pop.client_id, act.client_id IS NULL AS churn,
                ((pop.client_id * 37) % 100 + 0.5) / 100 AS preds
         FROM pop LEFT JOIN act ON pop.client_id = act.client_id),
k AS (SELECT count(*) FILTER (WHERE churn AND preds > 0.2) AS tp, count(*) FILTER (WHERE churn AND NOT preds > 0.2) AS fn,
             count(*) FILTER (WHERE NOT churn AND preds > 0.2) AS fp, count(*) FILTER (WHERE NOT churn AND NOT preds > 0.2) AS tn FROM snap)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fn AS BIGINT) AS fn, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2.0
       WHEN tp + fn > 0 THEN tp / (tp + fn) WHEN tn + fp > 0 THEN tn / (tn + fp) END AS balanced_accuracy
FROM k
