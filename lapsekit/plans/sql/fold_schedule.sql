-- Backward folds: each fold's last purchase day before the previous fold's test anchor.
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
SELECT CAST(fold AS INTEGER) AS fold, cutoff, last_purchase,
       CAST(last_purchase - INTERVAL 60 DAY AS DATE) AS test_anchor,
       CAST(last_purchase - INTERVAL 120 DAY AS DATE) AS train_anchor,
       CAST(last_purchase - INTERVAL 180 DAY AS DATE) AS feature_start
FROM f
