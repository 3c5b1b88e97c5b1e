-- Return and purchase lines per client, joined the long way with a full outer join.
WITH r AS (SELECT client_id, count(*) AS n FROM order_lines WHERE sales_net < 0 AND client_id IS NOT NULL GROUP BY 1),
p AS (SELECT client_id, count(*) AS n FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY 1)
SELECT coalesce(r.client_id, p.client_id) AS client_id,
       CAST(coalesce(r.n, 0) AS BIGINT) AS return_lines, CAST(coalesce(p.n, 0) AS BIGINT) AS purchase_lines
FROM r FULL OUTER JOIN p ON r.client_id = p.client_id
