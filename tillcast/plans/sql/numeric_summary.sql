WITH names AS (
    SELECT unnest(['sales_amount', 'customers', 'is_open', 'promo', 'school_holiday',
                   'competition_distance']) AS column_name
), cells AS (
    SELECT column_name, x
    FROM $enriched UNPIVOT (x FOR column_name IN (
        sales_amount, customers, is_open, promo, school_holiday, competition_distance))
)
SELECT column_name, count(x) AS value_count,
       (SELECT count(*) FROM daily_sales) - count(x) AS null_count,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
