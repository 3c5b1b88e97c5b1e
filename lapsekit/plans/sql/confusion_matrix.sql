-- Actual against flagged churn on the latest test snapshot with the stand-in score.
WITH l AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net FROM order_lines WHERE client_id IS NOT NULL),
m AS (SELECT max(day) AS M FROM l WHERE sales_net > 0),
a AS (SELECT CAST(M - INTERVAL 60 DAY AS DATE) AS T, M FROM m),
pop AS (SELECT DISTINCT l.client_id FROM l, a
        WHERE l.sales_net > 0 AND l.day >= CAST(a.T - INTERVAL 60 DAY AS DATE) AND l.day < a.T),
act AS (SELECT DISTINCT l.client_id FROM l, a WHERE l.sales_net > 0 AND l.day >= a.T AND l.day <= a.M),
snap AS (SELECT pop.client_id, act.client_id IS NULL AS churn,
                ((pop.client_id * 37) % 100 + 0.5) / 100 AS preds
         FROM pop LEFT JOIN act ON pop.client_id = act.client_id),
cells AS (SELECT * FROM (VALUES (true, true), (true, false), (false, true), (false, false)) v(actual, flagged))
SELECT cells.actual, cells.flagged,
  CAST((SELECT count(*) FROM snap WHERE snap.churn = cells.actual AND (snap.preds > 0.2) = cells.flagged) AS BIGINT) AS clients
FROM cells
