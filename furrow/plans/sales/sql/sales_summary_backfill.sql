SELECT category, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       sum(quantity)::BIGINT AS total_quantity, sum(price::DECIMAL(38, 2) * quantity) AS total_revenue
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, sold_at) AS window_start FROM sales_transactions)
GROUP BY ALL
