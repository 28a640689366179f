WITH reports AS (
    SELECT unnest(['chain', CAST(store_id AS VARCHAR)]) AS series, row_id, sales_amount,
           sale_date + CAST(7 - isodow(sale_date) AS INT) AS week_end
    FROM daily_sales
), weeks AS (
    SELECT series,
           CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE)
               AS week_end
    FROM reports GROUP BY series
)
SELECT series, week_end, count(row_id) AS row_count, avg(sales_amount) AS mean_sales
FROM weeks LEFT JOIN reports USING (series, week_end)
GROUP BY series, week_end
