SELECT store_id,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC, row_id DESC) AS INT)
           AS recency,
       row_id, sale_date, sales_amount, is_open, promo
FROM daily_sales
QUALIFY recency <= 10
