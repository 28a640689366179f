SELECT sale_date, count(*) AS row_count, avg(sales_amount) AS actual_mean,
       avg(forecast) AS forecast_mean, 0.9 * forecast_mean AS band_low,
       1.1 * forecast_mean AS band_high, actual_mean BETWEEN band_low AND band_high AS in_band
FROM $benchmark
GROUP BY sale_date
