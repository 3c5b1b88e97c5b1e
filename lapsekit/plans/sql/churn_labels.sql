-- Churn in the test window [T, M] and the train window [T-60, T) for every client with a line.
WITH l AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net FROM order_lines WHERE client_id IS NOT NULL),
m AS (SELECT max(day) AS M FROM l WHERE sales_net > 0),
c AS (SELECT DISTINCT client_id FROM l),
t AS (SELECT DISTINCT client_id FROM l, m WHERE sales_net > 0 AND day >= CAST(m.M - INTERVAL 60 DAY AS DATE) AND day <= m.M),
r AS (SELECT DISTINCT client_id FROM l, m WHERE sales_net > 0 AND day >= CAST(m.M - INTERVAL 120 DAY AS DATE)
        AND day < CAST(m.M - INTERVAL 60 DAY AS DATE))
SELECT 'test' AS split, c.client_id, t.client_id IS NULL AS churn FROM c LEFT JOIN t ON c.client_id = t.client_id
UNION ALL
SELECT 'train' AS split, c.client_id, r.client_id IS NULL AS churn FROM c LEFT JOIN r ON c.client_id = r.client_id
