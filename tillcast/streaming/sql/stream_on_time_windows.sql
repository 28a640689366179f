SELECT aligned_start AS window_start, count(*) FILTER (on_time) AS on_time_rows,
       count(*) FILTER (NOT on_time) AS late_rows,
       avg(weekday) FILTER (on_time AND trading) AS weekday_mean,
       avg(promo) FILTER (on_time AND trading) AS promo_mean
FROM (SELECT *, received_at < aligned_start + INTERVAL 8 DAY AS on_time FROM $windowed)
GROUP BY aligned_start
