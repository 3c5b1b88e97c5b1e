-- Every client with any line: first and last day and number of lines.
SELECT client_id, min(CAST(date_order AS DATE)) AS first_day, max(CAST(date_order AS DATE)) AS last_day,
       CAST(count(*) AS BIGINT) AS lines
FROM order_lines WHERE client_id IS NOT NULL GROUP BY 1
