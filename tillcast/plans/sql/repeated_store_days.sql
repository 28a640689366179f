SELECT store_id, sale_date, count(*) AS report_count,
       count(DISTINCT (day_of_week, sales_amount, customers, is_open, promo, state_holiday,
                       school_holiday)) AS version_count,
       min(sales_amount) AS min_sales, max(sales_amount) AS max_sales,
       first(row_id ORDER BY received_at DESC, row_id DESC) AS latest_row_id
FROM daily_sales
GROUP BY store_id, sale_date
HAVING count(*) > 1
