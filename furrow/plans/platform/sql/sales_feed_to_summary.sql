WITH sales AS (
    SELECT DISTINCT * EXCLUDE (price), time_bucket(INTERVAL 1 SECOND, record_ts) AS sold_at,
           (try_cast(round(price::DOUBLE * 100) AS DECIMAL(10, 0)) * 0.01)::DECIMAL(10, 2) AS price
    FROM transaction_feed
), stored AS (
    SELECT *
    FROM sales
    WHERE price IS NOT NULL AND quantity IS NOT NULL
      AND length(transaction_id) <= 50 AND length(product_id) <= 50 AND length(category) <= 100
    QUALIFY row_number() OVER (PARTITION BY transaction_id, sold_at ORDER BY log_offset, log_partition) = 1
)
SELECT category, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       sum(quantity)::BIGINT AS total_quantity, sum(price::DECIMAL(38, 2) * quantity) AS total_revenue
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, sold_at) AS window_start FROM stored)
GROUP BY ALL
