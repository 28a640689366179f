-- Every date text of the international tables that is a real date.
SELECT date_text, TRY_CAST(date_text AS DATE) AS sale_date
FROM (SELECT date_text FROM country_sales UNION SELECT date_text FROM country_holidays)
WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
  AND TRY_CAST(date_text AS DATE) IS NOT NULL
