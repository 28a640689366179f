-- Each week's monitored means against those of the first week.
WITH means AS $window_means, based AS (
    SELECT *,
           first_value(window_mean) OVER (PARTITION BY feature ORDER BY window_start) AS base_mean
    FROM (SELECT window_start, 'day_of_week' AS feature, weekday_mean AS window_mean FROM means
          UNION ALL
          SELECT window_start, 'promo', promo_mean FROM means)
)
SELECT *, abs(window_mean - base_mean) / abs(nullif(base_mean, 0)) AS rel_change,
       coalesce(rel_change - 0.2 > 1e-9, false) AS drifted
FROM based
