-- Labelled train and test snapshots of five backward folds, built with one join per feature block.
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
),
an AS (
  SELECT fold, 'test' AS split, CAST(last_purchase - INTERVAL 60 DAY AS DATE) AS a,
         CAST(last_purchase - INTERVAL 60 DAY AS DATE) AS ls, CAST(last_purchase + INTERVAL 1 DAY AS DATE) AS le FROM f
  UNION ALL
  SELECT fold, 'train', CAST(last_purchase - INTERVAL 120 DAY AS DATE),
         CAST(last_purchase - INTERVAL 120 DAY AS DATE), CAST(last_purchase - INTERVAL 60 DAY AS DATE) FROM f
),
l AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net, quantity, order_channel
      FROM order_lines WHERE client_id IS NOT NULL),
w AS (
  SELECT an.fold, an.split, an.a, l.client_id,
         sum(l.sales_net) AS s, sum(coalesce(l.quantity, 0)) AS q, count(*) AS n,
         count(*) FILTER (WHERE order_channel = 'at the store') AS c1,
         count(*) FILTER (WHERE order_channel = 'by phone') AS c2,
         count(*) FILTER (WHERE order_channel = 'online') AS c3,
         count(*) FILTER (WHERE order_channel = 'sales rep visit') AS c4,
         count(*) FILTER (WHERE order_channel = 'other') AS c5
  FROM an JOIN l ON l.day >= CAST(an.a - INTERVAL 60 DAY AS DATE) AND l.day < an.a
  WHERE l.sales_net > 0 GROUP BY 1, 2, 3, 4),
h AS (
  SELECT an.fold, an.split, l.client_id, sum(l.sales_net) AS s, sum(coalesce(l.quantity, 0)) AS q, count(*) AS n
  FROM an JOIN l ON l.day < an.a WHERE l.sales_net > 0 GROUP BY 1, 2, 3),
pdays AS (
  SELECT DISTINCT an.fold, an.split, l.client_id, l.day
  FROM an JOIN l ON l.day < an.a WHERE l.sales_net > 0),
gaps AS (
  SELECT fold, split, client_id, day - lag(day) OVER (PARTITION BY fold, split, client_id ORDER BY day) AS gap FROM pdays),
mg AS (SELECT fold, split, client_id, floor(avg(gap)) AS g FROM gaps GROUP BY 1, 2, 3),
fill AS (SELECT fold, split, avg(g) AS fv FROM mg WHERE g IS NOT NULL GROUP BY 1, 2),
ret AS (
  SELECT an.fold, an.split, l.client_id, count(*) AS r,
         count(*) FILTER (WHERE l.day >= CAST(an.a - INTERVAL 60 DAY AS DATE)) AS rn
  FROM an JOIN l ON l.day < an.a WHERE l.sales_net < 0 GROUP BY 1, 2, 3),
lab AS (
  SELECT DISTINCT an.fold, an.split, l.client_id
  FROM an JOIN l ON l.day >= an.ls AND l.day < an.le WHERE l.sales_net > 0)
SELECT CAST(w.fold AS INTEGER) AS fold, w.split, w.a AS anchor_date, w.client_id,
       CAST(w.s AS DECIMAL(28,4)) AS sales_net, CAST(w.q AS BIGINT) AS quantity,
       CAST(w.c1 AS BIGINT) AS ch_at_the_store, CAST(w.c2 AS BIGINT) AS ch_by_phone, CAST(w.c3 AS BIGINT) AS ch_online,
       CAST(w.c4 AS BIGINT) AS ch_sales_rep_visit, CAST(w.c5 AS BIGINT) AS ch_other,
       CAST(w.s AS DOUBLE) / nullif(CAST(h.s AS DOUBLE), 0) AS perc_sales_net,
       CAST(w.q AS DOUBLE) / nullif(CAST(h.q AS DOUBLE), 0) AS perc_quantity,
       CAST(w.n AS DOUBLE) / nullif(CAST(h.n AS DOUBLE), 0) AS perc_nr_orders,
       CAST(coalesce(mg.g, fill.fv) AS DOUBLE) AS avg_time_purchase,
       CAST(coalesce(ret.r, 0) AS BIGINT) AS return_count,
       CAST(coalesce(ret.r, 0) AS DOUBLE) / nullif(CAST(h.n AS DOUBLE), 0) AS ret_pct,
       CAST(coalesce(ret.rn, 0) AS BIGINT) AS return_count_now,
       CAST(coalesce(ret.rn, 0) AS DOUBLE) / nullif(CAST(w.n AS DOUBLE), 0) AS ret_pct_now,
       lab.client_id IS NULL AS churn
FROM w
JOIN h ON h.fold = w.fold AND h.split = w.split AND h.client_id = w.client_id
LEFT JOIN mg ON mg.fold = w.fold AND mg.split = w.split AND mg.client_id = w.client_id
LEFT JOIN fill ON fill.fold = w.fold AND fill.split = w.split
LEFT JOIN ret ON ret.fold = w.fold AND ret.split = w.split AND ret.client_id = w.client_id
LEFT JOIN lab ON lab.fold = w.fold AND lab.split = w.split AND lab.client_id = w.client_id
