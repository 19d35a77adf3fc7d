WITH judged AS (
    SELECT sold_at::DATE AS sale_date, category, price::DECIMAL(20, 2) * quantity AS revenue,
           max(sold_at) OVER (PARTITION BY category ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               >= date_trunc('minute', sold_at) + INTERVAL 1 MINUTE AS is_late
    FROM (SELECT * REPLACE (timezone('UTC', sold_at) AS sold_at) FROM sales_transactions)
)
SELECT sale_date, category, count(*) AS sale_count, count(*) FILTER (is_late) AS late_sales,
       sum(revenue)::DECIMAL(38, 2) AS total_revenue,
       coalesce(sum(revenue) FILTER (is_late), 0)::DECIMAL(38, 2) AS late_revenue
FROM judged
GROUP BY ALL
