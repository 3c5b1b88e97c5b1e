-- Frequency of each channel spelling and each relationship value.
SELECT 'order_channel' AS source_column, order_channel AS value, CAST(count(*) AS BIGINT) AS rows
FROM order_lines WHERE order_channel IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'quali_relation', quali_relation, CAST(count(*) AS BIGINT)
FROM client_relations WHERE quali_relation IS NOT NULL GROUP BY 2
