WITH sales AS (
    SELECT DISTINCT * EXCLUDE (price), time_bucket(INTERVAL 1 SECOND, record_ts) AS sold_at,
           (try_cast(round(price::DOUBLE * 100) AS DECIMAL(10, 0)) * 0.01)::DECIMAL(10, 2) AS price
    FROM transaction_feed
), feed AS (
    SELECT *
    FROM sales
    WHERE price IS NOT NULL AND quantity IS NOT NULL
      AND length(transaction_id) <= 50 AND length(product_id) <= 50 AND length(category) <= 100
    QUALIFY row_number() OVER (PARTITION BY transaction_id, sold_at ORDER BY log_offset DESC, log_partition DESC) = 1
)
SELECT transaction_id, sold_at,
       coalesce(feed.product_id, stored.product_id) AS product_id, coalesce(feed.category, stored.category) AS category,
       coalesce(feed.quantity, stored.quantity) AS quantity, coalesce(feed.price, stored.price) AS price,
       CASE WHEN stored.row_id IS NULL THEN 'inserted'
            WHEN feed.log_offset IS NULL THEN 'kept'
            WHEN feed.product_id = stored.product_id AND feed.category = stored.category
                 AND feed.quantity = stored.quantity AND feed.price = stored.price THEN 'kept'
            ELSE 'updated' END AS merge_action
FROM feed FULL JOIN sales_transactions AS stored USING (transaction_id, sold_at)
