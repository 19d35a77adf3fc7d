WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, sold_at) AS window_start, max(sold_at) OVER earlier AS stream_time
    FROM sales_transactions
    WINDOW earlier AS (PARTITION BY category ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT category, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       sum(quantity)::BIGINT AS total_quantity, sum(price::DECIMAL(38, 2) * quantity) AS total_revenue
FROM timed
WHERE stream_time IS NULL OR stream_time < window_start + INTERVAL 1 MINUTE
GROUP BY ALL
