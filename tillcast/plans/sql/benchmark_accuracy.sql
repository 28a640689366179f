WITH scoped AS (
    SELECT unnest(['chain', 'store_type', 'store']) AS scope,
           unnest(['all', store_type, CAST(store_id AS VARCHAR)]) AS group_value,
           sales_amount, residual
    FROM $benchmark LEFT JOIN store_profiles USING (store_id)
)
SELECT scope, group_value, count(*) AS row_count, avg(abs(residual)) AS mae,
       avg(pow(residual, 2)) AS mse, 100 * sqrt(avg(pow(residual / sales_amount, 2))) AS rmspe
FROM scoped
WHERE group_value IS NOT NULL
GROUP BY scope, group_value
