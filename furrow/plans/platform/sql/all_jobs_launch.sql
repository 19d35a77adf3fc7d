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
SELECT unnest(['alert_topic', 'alert_documents']) AS output_name,
       count(*) FILTER (temperature > 35 AND NOT isnan(temperature)) + count(*) FILTER (humidity < 30) AS row_count
FROM sensor_telemetry
UNION ALL
SELECT unnest(['sales_table', 'sales_topic']), count(*) FROM stored
UNION ALL
SELECT 'sales_summary', count(DISTINCT (category, time_bucket(INTERVAL 1 MINUTE, sold_at))) FROM stored
