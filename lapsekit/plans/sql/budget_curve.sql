-- Running cost, value and return per cost in priority order (stand-in score).
WITH l AS (SELECT CAST(date_order AS DATE) AS day, client_id, sales_net FROM order_lines WHERE client_id IS NOT NULL),
m AS (SELECT max(day) AS M FROM l WHERE sales_net > 0),
a AS (SELECT CAST(M - INTERVAL 60 DAY AS DATE) AS T, M FROM m),
pop AS (SELECT DISTINCT l.client_id FROM l, a
        WHERE l.sales_net > 0 AND l.day >= CAST(a.T - INTERVAL 60 DAY AS DATE) AND l.day < a.T),
act AS (SELECT DISTINCT l.client_id FROM l, a WHERE l.sales_net > 0 AND l.day >= a.T AND l.day <= a.M),
snap AS (SELECT pop.client_id, act.client_id IS NULL AS churn,
                ((pop.client_id * 37) % 100 + 0.5) / 100 AS preds
         FROM pop LEFT JOIN act ON pop.client_id = act.client_id),
pd AS (SELECT DISTINCT l.client_id, l.day FROM l, a WHERE l.sales_net > 0 AND l.day < a.T),
gg AS (SELECT client_id, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM pd),
mg AS (SELECT client_id, floor(avg(gap)) AS g FROM gg GROUP BY 1),
fill AS (SELECT avg(g) AS fv FROM mg WHERE g IS NOT NULL),
popg AS (SELECT snap.client_id, snap.preds, CAST(coalesce(mg.g, fill.fv) AS DOUBLE) AS avg_time_purchase
         FROM snap LEFT JOIN mg ON mg.client_id = snap.client_id, fill),
c AS (SELECT CAST(max(CAST(date_order AS DATE)) - INTERVAL 60 DAY AS DATE) AS C FROM order_lines),
kept AS (SELECT l.client_id, l.day, l.sales_net FROM l JOIN popg ON l.client_id = popg.client_id, c WHERE l.day < c.C),
lk AS (SELECT max(day) AS L FROM kept),
ten AS (SELECT client_id, min(day) AS first_day, greatest(1, least(365, max(lk.L) - min(day))) AS nr_days_client
        FROM kept, lk GROUP BY client_id),
ty AS (SELECT client_id, sum(sales_net) AS s, count(*) AS n FROM kept, lk
       WHERE day >= CAST(lk.L - INTERVAL 365 DAY AS DATE) AND day <= lk.L GROUP BY 1),
rel AS (SELECT client_id, min(quali_relation) AS quali_relation
        FROM (SELECT DISTINCT client_id, quali_relation FROM client_relations) GROUP BY client_id HAVING count(*) = 1),
cv AS (SELECT ten.client_id, popg.avg_time_purchase, rel.quali_relation, CAST(ten.nr_days_client AS BIGINT) AS nr_days_client,
              CAST(ty.s AS DECIMAL(28,4)) AS sales_last_year,
              (CAST(ty.s AS DOUBLE) / ten.nr_days_client) * (365.0 / (popg.avg_time_purchase + 1)) AS potential_revenue,
              popg.preds
       FROM ten JOIN popg ON ten.client_id = popg.client_id
       LEFT JOIN ty ON ty.client_id = ten.client_id LEFT JOIN rel ON rel.client_id = ten.client_id),
pr AS (SELECT client_id, quali_relation, potential_revenue, preds,
         CASE WHEN quali_relation = 'Agreeable client' AND potential_revenue < 10000 THEN 25.0
              WHEN quali_relation = 'Agreeable client' AND potential_revenue >= 10000 THEN 100.0
              WHEN quali_relation = 'Demanding client' AND potential_revenue < 9500 THEN 100.0
              WHEN quali_relation = 'Demanding client' AND potential_revenue >= 9500 THEN 250.0
              WHEN quali_relation = 'Difficult client' AND potential_revenue >= 9800 THEN 400.0 END AS cost_intervention,
         CASE WHEN quali_relation = 'Agreeable client' AND potential_revenue < 10000 THEN 'Low Hanging Fruits'
              WHEN quali_relation = 'Agreeable client' AND potential_revenue >= 10000 THEN 'Prime'
              WHEN quali_relation = 'Demanding client' AND potential_revenue < 9500 THEN 'Nice to Have'
              WHEN quali_relation = 'Demanding client' AND potential_revenue >= 9500 THEN 'Valuable'
              WHEN quali_relation = 'Difficult client' AND potential_revenue >= 9800 THEN 'High Efforts & Return'
              ELSE '' END AS client_rank
       FROM cv),
pi AS (SELECT *, CASE WHEN cost_intervention IS NOT NULL THEN 0.5 * preds * potential_revenue END AS expected_gain FROM pr),
pv AS (SELECT *, expected_gain - cost_intervention / 0.78 AS expected_value FROM pi),
priced AS (SELECT *, expected_value / cost_intervention AS return_per_cost FROM pv),
curve AS (SELECT client_id, client_rank,
   CAST(row_number() OVER w AS BIGINT) AS priority, cost_intervention, expected_value, return_per_cost,
   sum(cost_intervention) OVER w AS cost_sum, sum(expected_value) OVER w AS expected_value_sum,
   sum(return_per_cost) OVER w AS return_per_cost_sum
   FROM priced WHERE cost_intervention IS NOT NULL
   WINDOW w AS (ORDER BY return_per_cost DESC, client_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT client_id, priority, cost_intervention, expected_value, return_per_cost, cost_sum, expected_value_sum, return_per_cost_sum
FROM curve
