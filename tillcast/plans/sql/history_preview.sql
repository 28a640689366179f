SELECT row_id, CAST(row_number() OVER (ORDER BY row_id) AS INT) AS row_no,
       * EXCLUDE (row_id, received_at)
FROM daily_sales
QUALIFY row_no <= 5000
