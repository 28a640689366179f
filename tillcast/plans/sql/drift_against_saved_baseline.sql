WITH cells AS (
    SELECT aligned_start, trading, sale_date < DATE '2014-01-01' AS warm_up,
           unnest(['day_of_week', 'promo', 'school_holiday', 'customers', 'sales_amount'])
               AS feature,
           unnest([weekday, promo, school_holiday, customers, sales_amount]) AS x
    FROM $windowed
), baseline AS (
    SELECT feature, avg(x) AS base_mean, stddev_samp(x) AS base_std
    FROM cells WHERE warm_up AND trading GROUP BY feature
)
SELECT aligned_start AS window_start, feature, base_mean, base_std,
       avg(x) FILTER (trading) AS window_mean,
       abs(window_mean - base_mean) / abs(nullif(base_mean, 0)) AS rel_change,
       coalesce(rel_change - 0.2 > 1e-9, false) AS drifted
FROM cells LEFT JOIN baseline USING (feature)
WHERE NOT warm_up
GROUP BY aligned_start, feature, base_mean, base_std
