WITH sales AS (
    SELECT DISTINCT * EXCLUDE (price), time_bucket(INTERVAL 1 SECOND, record_ts) AS sold_at,
           (try_cast(round(price::DOUBLE * 100) AS DECIMAL(10, 0)) * 0.01)::DECIMAL(10, 2) AS price
    FROM transaction_feed
), feed AS (
    SELECT *
    FROM sales
    WHERE transaction_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, sold_at ORDER BY log_offset DESC, log_partition DESC) = 1
)
SELECT (sold_at AT TIME ZONE 'UTC')::DATE AS sale_date,
       CASE WHEN stored.row_id IS NULL THEN 'feed_only'
            WHEN feed.log_offset IS NULL THEN 'table_only'
            WHEN feed.product_id = stored.product_id AND feed.category = stored.category
                 AND feed.quantity = stored.quantity AND feed.price = stored.price THEN 'equal'
            ELSE 'different' END AS match_status,
       count(*) AS pairs,
       coalesce(sum(feed.price::DECIMAL(38, 2) * feed.quantity), 0) AS feed_revenue,
       coalesce(sum(stored.price::DECIMAL(38, 2) * stored.quantity), 0) AS table_revenue
FROM feed FULL JOIN sales_transactions AS stored USING (transaction_id, sold_at)
GROUP BY ALL
