WITH enriched AS $enriched, grouped AS (
    SELECT sales_amount, CAST(day_of_week AS VARCHAR) AS weekday,
           CAST(day(sale_date) AS VARCHAR) AS day_of_month,
           CAST(sale_date + CAST(7 - isodow(sale_date) AS INT) AS VARCHAR) AS week, store_type,
           if(sales_amount > 0, CAST(promo AS VARCHAR), NULL) AS promo
    FROM enriched
)
SELECT study, group_value, count(*) AS row_count, avg(sales_amount) AS mean_sales
FROM grouped UNPIVOT (group_value FOR study IN (weekday, day_of_month, week, store_type, promo))
GROUP BY study, group_value
UNION ALL
SELECT 'integrity', 'closed_with_sales', count(*), avg(sales_amount)
FROM enriched WHERE is_open = 0 AND sales_amount > 0
UNION ALL
SELECT 'integrity', 'missing_distance', count(*), avg(sales_amount)
FROM enriched WHERE competition_distance IS NULL
