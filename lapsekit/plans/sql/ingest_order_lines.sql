-- Valid data lines of the raw export files, typed; header, blank and comment lines skipped.
WITH t AS (SELECT file_name, line_no, regexp_replace(line, '^' || chr(65279), '') AS x FROM line_feed),
d AS (SELECT * FROM t
      WHERE x <> 'date_order;date_invoice;product_id;client_id;sales_net;quantity;order_channel;branch_id'
        AND NOT regexp_full_match(x, ' *') AND NOT starts_with(x, '#')),
s AS (SELECT file_name, line_no, string_split(x, ';') AS f FROM d),
p AS (SELECT file_name, line_no, trim(f[1], ' ') AS a1, trim(f[2], ' ') AS a2, trim(f[3], ' ') AS a3, trim(f[4], ' ') AS a4,
             trim(f[5], ' ') AS a5, trim(f[6], ' ') AS a6, trim(f[7], ' ') AS a7, trim(f[8], ' ') AS a8
      FROM s WHERE len(f) = 8)
SELECT file_name, line_no,
       CAST(a1 AS DATE) AS date_order,
       CASE WHEN a2 = '' THEN NULL ELSE CAST(a2 AS DATE) END AS date_invoice,
       CASE WHEN a3 = '' THEN NULL ELSE CAST(a3 AS BIGINT) END AS product_id,
       CAST(a4 AS BIGINT) AS client_id,
       CAST(a5 AS DECIMAL(18,4)) AS sales_net,
       CASE WHEN a6 = '' THEN NULL ELSE CAST(a6 AS BIGINT) END AS quantity,
       CASE WHEN a7 = '' THEN NULL ELSE a7 END AS order_channel,
       CASE WHEN a8 = '' THEN NULL ELSE CAST(a8 AS BIGINT) END AS branch_id
FROM p
WHERE regexp_full_match(a1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(a1 AS DATE) IS NOT NULL
  AND (a2 = '' OR (regexp_full_match(a2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(a2 AS DATE) IS NOT NULL))
  AND (a3 = '' OR (regexp_full_match(a3, '-?[0-9]+') AND try_cast(a3 AS BIGINT) IS NOT NULL))
  AND regexp_full_match(a4, '[0-9]+') AND try_cast(a4 AS BIGINT) IS NOT NULL
  AND regexp_full_match(a5, '-?[0-9]+(\.[0-9]{1,4})?') AND try_cast(a5 AS DECIMAL(18,4)) IS NOT NULL
  AND (a6 = '' OR (regexp_full_match(a6, '-?[0-9]+') AND try_cast(a6 AS BIGINT) IS NOT NULL))
  AND (a8 = '' OR (regexp_full_match(a8, '-?[0-9]+') AND try_cast(a8 AS BIGINT) IS NOT NULL))
