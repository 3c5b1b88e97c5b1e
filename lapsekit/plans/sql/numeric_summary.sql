-- Count, mean, sample standard deviation, min, interpolated quartiles and max per numeric column.
SELECT 'product_id' AS column_name, CAST(count(product_id) AS BIGINT) AS count, avg(CAST(product_id AS DOUBLE)) AS mean,
  stddev_samp(CAST(product_id AS DOUBLE)) AS std, CAST(min(product_id) AS DOUBLE) AS min,
  quantile_cont(CAST(product_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(product_id AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST(product_id AS DOUBLE), 0.75) AS q75, CAST(max(product_id) AS DOUBLE) AS max FROM order_lines UNION ALL
SELECT 'client_id' AS column_name, CAST(count(client_id) AS BIGINT) AS count, avg(CAST(client_id AS DOUBLE)) AS mean,
  stddev_samp(CAST(client_id AS DOUBLE)) AS std, CAST(min(client_id) AS DOUBLE) AS min,
  quantile_cont(CAST(client_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(client_id AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST(client_id AS DOUBLE), 0.75) AS q75, CAST(max(client_id) AS DOUBLE) AS max FROM order_lines UNION ALL
SELECT 'sales_net' AS column_name, CAST(count(sales_net) AS BIGINT) AS count, avg(CAST(sales_net AS DOUBLE)) AS mean,
  stddev_samp(CAST(sales_net AS DOUBLE)) AS std, CAST(min(sales_net) AS DOUBLE) AS min,
  quantile_cont(CAST(sales_net AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(sales_net AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST(sales_net AS DOUBLE), 0.75) AS q75, CAST(max(sales_net) AS DOUBLE) AS max FROM order_lines UNION ALL
SELECT 'quantity' AS column_name, CAST(count(quantity) AS BIGINT) AS count, avg(CAST(quantity AS DOUBLE)) AS mean,
  stddev_samp(CAST(quantity AS DOUBLE)) AS std, CAST(min(quantity) AS DOUBLE) AS min,
  quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q75, CAST(max(quantity) AS DOUBLE) AS max FROM order_lines UNION ALL
SELECT 'branch_id' AS column_name, CAST(count(branch_id) AS BIGINT) AS count, avg(CAST(branch_id AS DOUBLE)) AS mean,
  stddev_samp(CAST(branch_id AS DOUBLE)) AS std, CAST(min(branch_id) AS DOUBLE) AS min,
  quantile_cont(CAST(branch_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(branch_id AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST(branch_id AS DOUBLE), 0.75) AS q75, CAST(max(branch_id) AS DOUBLE) AS max FROM order_lines
