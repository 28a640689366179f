WITH classed AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
           CASE WHEN coalesce(sales_amount, 0) <= 0 THEN 'no_sales'
                WHEN is_open = 0 THEN 'closed'
                WHEN is_open = 1 THEN 'strict'
                ELSE 'doubtful' END AS class
    FROM daily_sales
)
SELECT month_start, count(*) AS row_count,
       count(*) FILTER (class = 'no_sales') AS no_sales,
       count(*) FILTER (class = 'closed') AS closed_with_sales,
       count(*) FILTER (class = 'doubtful') AS doubtful_open,
       count(*) FILTER (class = 'strict') AS strict_rows,
       count(*) FILTER (class IN ('doubtful', 'strict')) AS lenient_rows
FROM classed
GROUP BY month_start
