WITH days AS (SELECT * REPLACE (NULL AS sales_amount) FROM daily_sales)
SELECT row_id, store_id, sale_date, state_holiday AS holiday_code, competition_distance,
       competition_open_time
FROM $features
