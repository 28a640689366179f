WITH observed AS (
    SELECT unnest(['sales', 'log_sales']) AS variable,
           unnest([sales_amount, ln(1 + CAST(sales_amount AS DOUBLE))]) AS x
    FROM daily_sales WHERE sales_amount > 0
)
SELECT * FROM $histogram
