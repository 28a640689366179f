WITH RECURSIVE weeks AS (
    SELECT *, row_number() OVER (ORDER BY window_start) AS week_no FROM $window_means
), walk(week_no, base_no, drifted) AS (
    SELECT week_no, week_no, false FROM weeks WHERE week_no = 1
    UNION ALL
    SELECT w.week_no, b.week_no,
           coalesce(abs(w.weekday_mean / nullif(b.weekday_mean, 0) - 1) - 0.2 > 1e-9, false)
           OR coalesce(abs(w.promo_mean / nullif(b.promo_mean, 0) - 1) - 0.2 > 1e-9, false)
    FROM walk
    JOIN weeks w ON w.week_no = walk.week_no + 1
    JOIN weeks b ON b.week_no = if(walk.drifted, walk.week_no, walk.base_no)
)
SELECT w.window_start, w.weekday_mean, w.promo_mean, b.window_start AS base_start, drifted,
       CAST(count(*) FILTER (drifted) OVER (ORDER BY w.window_start) AS INT) AS drift_count
FROM walk JOIN weeks w USING (week_no) JOIN weeks b ON b.week_no = walk.base_no
