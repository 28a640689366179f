SELECT row_id, store_id, sale_date, sales_amount, customers, state_holiday,
       count(*) OVER (PARTITION BY store_id) AS store_exceptions
FROM daily_sales
WHERE is_open = 0 AND sales_amount > 0
