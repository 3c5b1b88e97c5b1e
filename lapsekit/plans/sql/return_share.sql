-- Share of order lines that are returns.
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE sales_net < 0) AS BIGINT) AS return_lines,
       CAST(count(*) FILTER (WHERE sales_net < 0) AS DOUBLE) / nullif(count(*), 0) AS return_share
FROM order_lines
