SELECT store_id,
       CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE)
           AS missing_date
FROM daily_sales GROUP BY store_id
EXCEPT
SELECT store_id, sale_date FROM daily_sales
