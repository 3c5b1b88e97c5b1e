-- Distinct branches, clients and products.
SELECT CAST(count(DISTINCT branch_id) AS BIGINT) AS branches, CAST(count(DISTINCT client_id) AS BIGINT) AS clients,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products FROM order_lines
