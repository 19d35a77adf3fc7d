WITH sales AS (
    SELECT DISTINCT * EXCLUDE (price), time_bucket(INTERVAL 1 SECOND, record_ts) AS sold_at,
           (try_cast(round(price::DOUBLE * 100) AS DECIMAL(10, 0)) * 0.01)::DECIMAL(10, 2) AS price
    FROM transaction_feed
), valid AS (
    SELECT log_partition, log_offset,
           row_number() OVER (PARTITION BY transaction_id, sold_at ORDER BY log_offset, log_partition) AS attempt
    FROM sales
    WHERE price IS NOT NULL AND quantity IS NOT NULL
      AND length(transaction_id) <= 50 AND length(product_id) <= 50 AND length(category) <= 100
)
SELECT log_partition, log_offset, transaction_id, sold_at, price,
       CASE WHEN attempt IS NULL THEN 'invalid'
            WHEN is_stored THEN 'exists'
            WHEN attempt > 1 THEN 'duplicate'
            ELSE 'inserted' END AS outcome
FROM sales
LEFT JOIN valid USING (log_partition, log_offset)
LEFT JOIN (SELECT DISTINCT transaction_id, sold_at, true AS is_stored FROM sales_transactions)
    USING (transaction_id, sold_at)
