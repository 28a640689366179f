WITH pairs AS (
    SELECT store_type, store_id, if(sales_amount IS NULL, NULL, competition_distance) AS x,
           if(competition_distance IS NULL, NULL, sales_amount) AS y
    FROM $enriched WHERE store_type IS NOT NULL
)
SELECT store_type, count(DISTINCT store_id) AS store_count, count(*) AS row_count,
       count(x) AS pair_count, avg(x) AS mean_distance, avg(y) AS mean_sales,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY store_type
