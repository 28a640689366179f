SELECT row_id, sales_amount, customers, competition_distance,
       coalesce(sales_amount NOT BETWEEN s[1] - 1.5 * (s[2] - s[1])
                                     AND s[2] + 1.5 * (s[2] - s[1]), false) AS sales_outlier,
       coalesce(customers NOT BETWEEN c[1] - 1.5 * (c[2] - c[1])
                                  AND c[2] + 1.5 * (c[2] - c[1]), false) AS customers_outlier,
       coalesce(competition_distance NOT BETWEEN d[1] - 1.5 * (d[2] - d[1])
                                             AND d[2] + 1.5 * (d[2] - d[1]), false)
           AS distance_outlier
FROM (SELECT *, quantile_cont(sales_amount, [0.25, 0.75]) OVER () AS s,
             quantile_cont(customers, [0.25, 0.75]) OVER () AS c,
             quantile_cont(competition_distance, [0.25, 0.75]) OVER () AS d
      FROM $enriched)
