WITH taken AS (
    SELECT window_start, sale_date,
           if(sales_amount > 0 AND coalesce(is_open, 1) <> 0, sales_amount, NULL) AS amount
    FROM (SELECT DISTINCT window_start FROM $drift_checks WHERE drifted)
    JOIN daily_sales ON sale_date < window_start
    QUALIFY row_number() OVER (
        PARTITION BY window_start ORDER BY sale_date DESC, row_id DESC) <= 100000
)
SELECT window_start, count(*) AS taken_rows, count(amount) AS train_rows,
       min(sale_date) AS oldest_date, max(sale_date) AS newest_date,
       avg(ln(1 + CAST(amount AS DOUBLE))) AS mean_target
FROM taken
GROUP BY window_start
