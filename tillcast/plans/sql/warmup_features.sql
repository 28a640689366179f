WITH days AS (
    SELECT *
    FROM (SELECT * FROM daily_sales WHERE sale_date < DATE '2014-01-01'
          ORDER BY sale_date, row_id LIMIT 100000)
    WHERE sales_amount > 0 AND coalesce(is_open, 1) <> 0
)
SELECT * EXCLUDE (store_id, store_type, assortment) FROM $features
