WITH products AS (
    SELECT (sold_at AT TIME ZONE 'UTC')::DATE AS sale_date, category, product_id,
           sum(quantity)::BIGINT AS total_quantity, sum(price::DECIMAL(38, 2) * quantity) AS total_revenue
    FROM sales_transactions
    GROUP BY ALL
)
SELECT sale_date, category,
       (row_number() OVER (PARTITION BY sale_date, category ORDER BY total_revenue DESC, product_id))::INTEGER AS place,
       product_id, total_quantity, total_revenue
FROM products
QUALIFY place <= 3
