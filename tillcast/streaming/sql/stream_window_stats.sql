SELECT aligned_start AS window_start, coalesce(store_type, 'nan') AS store_type,
       count(*) AS row_count, count(*) FILTER (trading) AS trading_rows,
       avg(weekday) FILTER (trading) AS weekday_mean, avg(promo) FILTER (trading) AS promo_mean,
       avg(sales_amount) FILTER (trading) AS sales_mean,
       stddev_samp(sales_amount) FILTER (trading) AS sales_std
FROM $windowed LEFT JOIN store_profiles USING (store_id)
GROUP BY 1, 2
