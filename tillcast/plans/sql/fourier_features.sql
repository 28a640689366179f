WITH days AS (SELECT * REPLACE (NULL AS sales_amount) FROM daily_sales)
SELECT row_id, sale_date, COLUMNS('fourier_(sin|cos)_[123]') FROM $features
