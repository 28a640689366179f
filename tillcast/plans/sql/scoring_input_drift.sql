WITH batches(row_id, batch) AS (
    VALUES (1, 'scoring_days'), (2, 'requests'), (3, 'scenarios')
), baseline(feature, base_mean) AS (
    VALUES ('day_of_week', 2.5e0), ('promo', 0.5), ('state_holiday', 0), ('school_holiday', 0.2),
           ('competition_distance', 10000), ('competition_open_time', 40)
), days AS (
    SELECT 1 AS row_id, NULL AS sales_amount, store_id, sale_date, promo, state_holiday,
           school_holiday
    FROM scoring_days WHERE coalesce(is_open, 1) <> 0
    UNION ALL
    SELECT 2, NULL, store_id, forecast_date, promo, state_holiday, school_holiday
    FROM $requests WHERE status = 'ok'
    UNION ALL
    SELECT 3, NULL, store_id, forecast_date, CAST(promo_active AS INT),
           CASE holiday_label WHEN 'Public Holiday' THEN 'a' WHEN 'Easter' THEN 'b'
               WHEN 'Christmas' THEN 'c' END,
           CAST(schools_closed AS INT)
    FROM what_if_scenarios
), inputs AS (
    UNPIVOT (
        SELECT row_id, CAST(COLUMNS('^(day_of_week|promo|.*_holiday|competition_.*)$') AS DOUBLE)
        FROM $features
    ) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE x
), checks AS (
    SELECT batch, feature, count(x) AS row_count, base_mean, avg(x) AS batch_mean,
           stddev_samp(x) AS batch_std,
           abs(batch_mean - base_mean) / nullif(abs(base_mean), 0) AS rel_change,
           coalesce(rel_change - 0.2 > 1e-9, false) AS drifted
    FROM batches CROSS JOIN baseline LEFT JOIN inputs USING (row_id, feature)
    GROUP BY batch, feature, base_mean
)
SELECT *, bool_or(drifted) OVER (PARTITION BY batch) AS batch_drifted FROM checks
