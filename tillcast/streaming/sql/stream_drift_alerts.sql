WITH cells AS (
    SELECT aligned_start, sale_date < DATE '2014-01-01' AS warm_up,
           unnest(['day_of_week', 'promo']) AS feature, unnest([weekday, promo]) AS x
    FROM $windowed WHERE trading
), baseline AS (
    SELECT feature, avg(x) AS base_mean FROM cells WHERE warm_up GROUP BY feature
)
SELECT aligned_start AS window_start, feature, count(*) AS trading_rows, base_mean,
       avg(x) AS window_mean, abs(avg(x) - base_mean) / abs(nullif(base_mean, 0)) AS rel_change
FROM cells JOIN baseline USING (feature)
WHERE NOT warm_up
GROUP BY aligned_start, feature, base_mean
HAVING rel_change - 0.2 > 1e-9
