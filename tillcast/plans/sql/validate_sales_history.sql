WITH enriched AS $enriched, sales AS (
    SELECT CAST(count(sales_amount) AS DOUBLE) AS count, avg(sales_amount) AS mean,
           stddev_samp(sales_amount) AS std, CAST(min(sales_amount) AS DOUBLE) AS min,
           quantile_cont(sales_amount, 0.25) AS q1, quantile_cont(sales_amount, 0.5) AS median,
           quantile_cont(sales_amount, 0.75) AS q3, CAST(max(sales_amount) AS DOUBLE) AS max
    FROM daily_sales
), null_counts AS (
    SELECT count(*) - count(COLUMNS(*)) FROM enriched
)
SELECT 'size' AS check_name, 'rows' AS subject, CAST(count(*) AS DOUBLE) AS result FROM daily_sales
UNION ALL
SELECT 'size', 'stores', count(DISTINCT store_id) FROM daily_sales
UNION ALL
SELECT 'nulls', name, n FROM null_counts UNPIVOT (n FOR name IN (COLUMNS(*))) WHERE n > 0
UNION ALL
SELECT 'missing_dates', CAST(store_id AS VARCHAR),
       max(sale_date) - min(sale_date) + 1 - count(DISTINCT sale_date) AS missing
FROM daily_sales GROUP BY store_id HAVING missing > 0
UNION ALL
SELECT 'store_type', store_type, count(*) FROM enriched WHERE store_type IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'sales', name, x FROM sales UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(*)))
UNION ALL
(SELECT 'monthly_mean', CAST(month_end AS VARCHAR), mean_sales
 FROM $monthly ORDER BY month_end LIMIT 5)
