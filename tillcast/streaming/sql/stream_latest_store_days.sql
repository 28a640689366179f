SELECT store_id, sale_date, row_id, sales_amount, customers, is_open, promo, received_at,
       report_count
FROM $latest
