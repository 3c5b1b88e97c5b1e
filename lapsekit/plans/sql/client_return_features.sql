-- Return and purchase lines before the latest test anchor and in its last 60 days.
WITH l AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net FROM order_lines WHERE client_id IS NOT NULL),
a AS (SELECT CAST(max(day) - INTERVAL 60 DAY AS DATE) AS anchor FROM l WHERE sales_net > 0),
c AS (
  SELECT client_id,
         count(*) FILTER (WHERE sales_net > 0) AS p, count(*) FILTER (WHERE sales_net < 0) AS r,
         count(*) FILTER (WHERE sales_net > 0 AND day >= CAST(a.anchor - INTERVAL 60 DAY AS DATE)) AS pn,
         count(*) FILTER (WHERE sales_net < 0 AND day >= CAST(a.anchor - INTERVAL 60 DAY AS DATE)) AS rn
  FROM l, a WHERE day < a.anchor AND sales_net <> 0 GROUP BY client_id)
SELECT client_id, CAST(p AS BIGINT) AS purchase_count, CAST(r AS BIGINT) AS return_count,
       CAST(r AS DOUBLE) / nullif(CAST(p AS DOUBLE), 0) AS ret_pct,
       CAST(pn AS BIGINT) AS purchase_count_now, CAST(rn AS BIGINT) AS return_count_now,
       CAST(rn AS DOUBLE) / nullif(CAST(pn AS DOUBLE), 0) AS ret_pct_now
FROM c
