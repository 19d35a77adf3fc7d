WITH periods AS (
    SELECT *, 'hour' AS grain, time_bucket(INTERVAL 1 HOUR, sold_at) AS period_start FROM sales_transactions
    UNION ALL
    SELECT *, 'day', time_bucket(INTERVAL 24 HOUR, sold_at) FROM sales_transactions
    UNION ALL
    SELECT *, 'all', NULL FROM sales_transactions
)
SELECT grain, period_start, category, count(*) AS sale_count, sum(quantity)::BIGINT AS total_quantity,
       sum(price::DECIMAL(38, 2) * quantity) AS total_revenue, count(DISTINCT product_id) AS products
FROM periods
GROUP BY grain, period_start, ROLLUP (category)
