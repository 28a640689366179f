SELECT entry_id, sale_date, CAST(year(sale_date) AS INT) AS year,
       CAST(month(sale_date) AS INT) AS month, CAST(day(sale_date) AS INT) AS day,
       CAST(day(sale_date) AS INT) AS day_of_month,
       CAST(isodow(sale_date) - 1 AS INT) AS day_of_week,
       if(isodow(sale_date) >= 6, 1, 0) AS is_weekend
FROM country_sales LEFT JOIN $dates USING (date_text)
