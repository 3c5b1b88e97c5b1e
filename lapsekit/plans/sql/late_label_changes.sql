-- Latest test snapshot before and after merging the first delivery of each late batch; changed clients only.
WITH merged AS (
  SELECT date_order, client_id, sales_net FROM order_lines
  UNION ALL
  SELECT l.date_order, l.client_id, l.sales_net FROM late_lines l
  JOIN (SELECT batch_id, min(received_at) AS r FROM late_lines GROUP BY 1) f ON l.batch_id = f.batch_id AND l.received_at = f.r
),
lb AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net FROM order_lines WHERE client_id IS NOT NULL),
mb AS (SELECT max(day) AS M, CAST(max(day) - INTERVAL 60 DAY AS DATE) AS T FROM lb WHERE sales_net > 0),
popb AS (SELECT DISTINCT l.client_id FROM lb l, mb m
        WHERE l.sales_net > 0 AND l.day >= CAST(m.T - INTERVAL 60 DAY AS DATE) AND l.day < m.T),
actb AS (SELECT DISTINCT l.client_id FROM lb l, mb m WHERE l.sales_net > 0 AND l.day >= m.T AND l.day <= m.M),
snapb AS (SELECT p.client_id, a.client_id IS NULL AS churn FROM popb p LEFT JOIN actb a ON p.client_id = a.client_id),
la AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net FROM merged WHERE client_id IS NOT NULL),
ma AS (SELECT max(day) AS M, CAST(max(day) - INTERVAL 60 DAY AS DATE) AS T FROM la WHERE sales_net > 0),
popa AS (SELECT DISTINCT l.client_id FROM la l, ma m
        WHERE l.sales_net > 0 AND l.day >= CAST(m.T - INTERVAL 60 DAY AS DATE) AND l.day < m.T),
acta AS (SELECT DISTINCT l.client_id FROM la l, ma m WHERE l.sales_net > 0 AND l.day >= m.T AND l.day <= m.M),
snapa AS (SELECT p.client_id, a.client_id IS NULL AS churn FROM popa p LEFT JOIN acta a ON p.client_id = a.client_id)
SELECT coalesce(b.client_id, a.client_id) AS client_id, (SELECT T FROM mb) AS anchor_before, (SELECT T FROM ma) AS anchor_after,
       b.churn AS churn_before, a.churn AS churn_after
FROM snapb b FULL OUTER JOIN snapa a ON b.client_id = a.client_id
WHERE b.churn IS DISTINCT FROM a.churn
