WITH stored AS $latest, changes AS (
    SELECT * FROM $lines WHERE verdict = 'good'
    QUALIFY row_number() OVER (
        PARTITION BY store_id, sale_date ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
), applied AS (
    SELECT c.*, if(s.row_id IS NULL, 'inserted', 'updated') AS outcome
    FROM changes c LEFT JOIN stored s USING (store_id, sale_date)
    WHERE s.row_id IS NULL OR c.received_at > s.received_at
)
SELECT store_id, sale_date, sales_amount, customers, is_open, promo, state_holiday, school_holiday,
       received_at, outcome
FROM (SELECT * FROM applied
      UNION ALL BY NAME
      SELECT *, 'kept' AS outcome FROM stored ANTI JOIN applied USING (store_id, sale_date))
