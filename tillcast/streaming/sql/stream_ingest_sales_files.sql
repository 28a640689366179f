WITH lines AS $lines
SELECT file_id, line_no, true AS loaded, store_id, sale_date, sales_amount, is_open, promo,
       store_type
FROM lines LEFT JOIN store_profiles USING (store_id)
WHERE verdict = 'good'
UNION ALL BY NAME
SELECT file_id, line_no, false AS loaded, line_text AS bad_text FROM lines WHERE verdict LIKE 'bad%'
