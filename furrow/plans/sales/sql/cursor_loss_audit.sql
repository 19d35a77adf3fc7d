WITH polled AS (
    SELECT *, max(sold_at) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_at
    FROM sales_transactions
)
SELECT time_bucket(INTERVAL 1 HOUR, sold_at) AS hour_start, count(*) AS sale_count,
       count(*) FILTER (sold_at = cursor_at) AS missed_tied, count(*) FILTER (sold_at < cursor_at) AS missed_late,
       coalesce(sum(price::DECIMAL(38, 2) * quantity) FILTER (sold_at <= cursor_at), 0) AS missed_revenue
FROM polled
GROUP BY ALL
