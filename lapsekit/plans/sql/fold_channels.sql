-- Channel spellings among each fold's purchase lines.
WITH RECURSIVE pd AS (
  SELECT DISTINCT CAST(date_order AS DATE) AS d
  FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL
),
f(fold, cutoff, last_purchase) AS (
  SELECT 0, CAST(NULL AS DATE), (SELECT max(d) FROM pd)
  UNION ALL
  SELECT f.fold + 1, CAST(f.last_purchase - INTERVAL 60 DAY AS DATE),
         (SELECT max(d) FROM pd WHERE d < CAST(f.last_purchase - INTERVAL 60 DAY AS DATE))
  FROM f WHERE f.fold < 4
)
SELECT CAST(f.fold AS INTEGER) AS fold, l.order_channel, CAST(count(*) AS BIGINT) AS purchase_lines
FROM f JOIN order_lines l
  ON (f.cutoff IS NULL OR CAST(l.date_order AS DATE) < f.cutoff)
WHERE l.sales_net > 0 AND l.order_channel IS NOT NULL
GROUP BY 1, 2
