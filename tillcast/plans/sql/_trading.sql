-- Reports of positive takings on days that are not reported closed.
SELECT * FROM daily_sales WHERE sales_amount > 0 AND coalesce(is_open, 1) <> 0
