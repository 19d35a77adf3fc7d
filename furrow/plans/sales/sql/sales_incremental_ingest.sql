SELECT 'sales_transactions' AS topic, transaction_id AS record_key, transaction_id, product_id, category, quantity,
       price::VARCHAR::FLOAT AS price, sold_at
FROM sales_transactions
