WITH joined AS $holiday_join
SELECT 'size' AS check_name, 'sales_rows' AS subject, count(*) AS row_count FROM country_sales
UNION ALL SELECT 'size', 'holiday_rows', count(*) FROM country_holidays
UNION ALL SELECT 'size', 'joined_rows', count(*) FROM joined
UNION ALL SELECT 'size', 'null_holiday_rows', count(*) FROM joined WHERE holiday IS NULL
UNION ALL SELECT 'size', 'complete_rows', count(*) FROM joined WHERE COLUMNS(*) IS NOT NULL
UNION ALL SELECT 'holiday', holiday, count(*) FROM joined WHERE holiday IS NOT NULL GROUP BY holiday
