-- Rows and mean sales of every month that the history spans.
WITH months AS (
    SELECT DISTINCT last_day(day) AS month_end
    FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS day
          FROM daily_sales)
)
SELECT month_end, count(row_id) AS row_count, avg(sales_amount) AS mean_sales
FROM months LEFT JOIN daily_sales ON last_day(sale_date) = month_end
GROUP BY month_end
