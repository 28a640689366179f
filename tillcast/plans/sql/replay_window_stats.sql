SELECT window_start, window_start + 7 AS window_end, count(*) AS row_count,
       count(*) FILTER (trading) AS trading_rows,
       avg(weekday) FILTER (trading) AS weekday_mean,
       stddev_samp(weekday) FILTER (trading) AS weekday_std,
       avg(promo) FILTER (trading) AS promo_mean,
       stddev_samp(promo) FILTER (trading) AS promo_std
FROM $windowed
GROUP BY window_start
