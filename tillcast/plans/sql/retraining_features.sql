WITH days AS (
    SELECT *
    FROM (SELECT * FROM daily_sales WHERE sale_date < DATE '2015-08-01'
          ORDER BY sale_date DESC, row_id DESC LIMIT 100000)
    WHERE sales_amount > 0 AND coalesce(is_open, 1) <> 0
)
SELECT * EXCLUDE (competition_open_time, store_type, assortment) FROM $features
