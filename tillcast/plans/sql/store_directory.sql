SELECT p.store_id, store_type, assortment,
       nullif(competition_distance, CAST('NaN' AS DOUBLE)) AS competition_distance,
       competition_since_month, competition_since_year, count(row_id) AS trading_rows,
       avg(sales_amount) AS mean_sales, max(sale_date) AS last_trading_date
FROM store_profiles p LEFT JOIN $trading t ON p.store_id = t.store_id
GROUP BY ALL
