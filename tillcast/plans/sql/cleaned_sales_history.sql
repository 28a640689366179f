WITH kept AS (
    SELECT * FROM $latest WHERE sales_amount > 0 AND coalesce(is_open, 1) <> 0
), quartiles AS (
    SELECT store_id, quantile_cont(sales_amount, 0.25) AS q1,
           quantile_cont(sales_amount, 0.75) AS q3
    FROM kept GROUP BY store_id
)
SELECT store_id, sale_date, row_id, sales_amount, promo,
       coalesce(customers, avg(customers) OVER (PARTITION BY store_id)) AS customers
FROM kept JOIN quartiles USING (store_id)
WHERE sales_amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
