WITH buys AS (
    SELECT client_id, CAST(date_order AS DATE) AS day, sales_net
    FROM order_lines WHERE sales_net > 0 AND client_id IS NOT NULL
), bounds AS (
    SELECT min(day) AS first_day, max(day) AS last_day FROM buys
), periods AS (
    SELECT CAST(period AS INTEGER) AS period, CAST(last_day - CAST(60 * period AS INTEGER) AS DATE) AS period_end
    FROM bounds, range(0, 1000) AS r(period)
    WHERE last_day - CAST(60 * (period + 2) - 1 AS INTEGER) >= first_day
), firsts AS (
    SELECT client_id, min(day) AS first_buy FROM buys GROUP BY client_id
), moves AS (
    SELECT period, client_id,
           coalesce(sum(sales_net) FILTER (WHERE day <= period_end - 60), 0) AS opening,
           coalesce(sum(sales_net) FILTER (WHERE day > period_end - 60), 0) AS closing
    FROM periods JOIN buys ON day <= period_end AND day > period_end - 120
    GROUP BY period, client_id
), tagged AS (
    SELECT m.*, period_end, first_buy > period_end - 60 AS is_new
    FROM moves m JOIN periods USING (period) JOIN firsts USING (client_id)
)
SELECT period, period_end - 59 AS period_start, period_end,
       coalesce(sum(opening), 0) AS opening_revenue,
       coalesce(sum(opening) FILTER (WHERE closing = 0), 0) AS lost_revenue,
       coalesce(sum(opening - closing) FILTER (WHERE closing > 0 AND closing < opening), 0) AS reduced_revenue,
       coalesce(sum(closing - opening) FILTER (WHERE opening > 0 AND closing > opening), 0) AS increased_revenue,
       coalesce(sum(closing) FILTER (WHERE closing > 0 AND is_new), 0) AS new_revenue,
       coalesce(sum(closing) FILTER (WHERE closing > 0 AND opening = 0 AND NOT is_new), 0) AS regained_revenue,
       coalesce(sum(closing), 0) AS closing_revenue,
       count(*) FILTER (WHERE opening > 0) AS opening_clients,
       count(*) FILTER (WHERE opening > 0 AND closing = 0) AS lost_clients,
       count(*) FILTER (WHERE closing > 0 AND closing < opening) AS reduced_clients,
       count(*) FILTER (WHERE opening > 0 AND closing > opening) AS increased_clients,
       count(*) FILTER (WHERE closing > 0 AND is_new) AS new_clients,
       count(*) FILTER (WHERE closing > 0 AND opening = 0 AND NOT is_new) AS regained_clients,
       count(*) FILTER (WHERE closing > 0) AS closing_clients
FROM periods LEFT JOIN tagged USING (period, period_end)
GROUP BY period, period_end
