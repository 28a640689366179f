-- The last report to arrive for each store and day.
SELECT *, count(*) OVER (PARTITION BY store_id, sale_date) AS report_count
FROM daily_sales
QUALIFY row_number() OVER (
    PARTITION BY store_id, sale_date ORDER BY received_at DESC, row_id DESC) = 1
