WITH means AS (
    SELECT store_id, window_start, avg(weekday) FILTER (trading) AS w,
           avg(promo) FILTER (trading) AS p
    FROM $windowed GROUP BY ALL
), checked AS (
    SELECT *, abs(w / nullif(first_value(w) OVER store, 0) - 1) - 0.2 > 1e-9
              OR abs(p / nullif(first_value(p) OVER store, 0) - 1) - 0.2 > 1e-9 AS drifted
    FROM means
    WINDOW store AS (PARTITION BY store_id ORDER BY window_start)
)
SELECT store_id, min(window_start) AS base_start, CAST(count(*) AS INT) AS window_count,
       CAST(count(*) FILTER (drifted) AS INT) AS drifted_windows,
       min(window_start) FILTER (drifted) AS first_drift,
       max(window_start) FILTER (drifted) AS last_drift
FROM checked
GROUP BY store_id
