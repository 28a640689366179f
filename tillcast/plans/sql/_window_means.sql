-- The monitored means of each week from the earliest date on.
SELECT window_start, avg(weekday) FILTER (trading) AS weekday_mean,
       avg(promo) FILTER (trading) AS promo_mean
FROM $windowed GROUP BY window_start
