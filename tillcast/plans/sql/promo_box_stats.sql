WITH amounts AS (
    SELECT promo, sales_amount AS x FROM daily_sales WHERE sales_amount > 0 AND promo IS NOT NULL
), quartiles AS (
    SELECT promo, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM amounts GROUP BY promo
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM amounts JOIN quartiles USING (promo)
)
SELECT promo, count(*) AS row_count, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY ALL
