WITH days AS (
    SELECT store_id, sale_date, count(*) AS reports,
           sale_date - lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS gap
    FROM daily_sales GROUP BY store_id, sale_date
), stores AS (
    SELECT store_id FROM daily_sales UNION SELECT store_id FROM store_profiles
)
SELECT store_id, store_id IN (SELECT store_id FROM store_profiles) AS has_profile,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       CAST(coalesce(sum(reports), 0) AS BIGINT) AS row_count,
       CAST(count(sale_date) AS INT) AS days_present,
       CAST(coalesce(sum(gap), 0) AS INT) AS days_missing,
       CAST(count(*) FILTER (gap > 0) AS INT) AS gap_count,
       CAST(coalesce(max(gap), 0) AS INT) AS longest_gap
FROM stores LEFT JOIN days USING (store_id)
GROUP BY store_id
