-- Easter by Oudin's rule (1940), which is not the one that the job uses.
WITH dated AS (
    SELECT entry_id, sale_date, year(sale_date) AS y, y // 100 AS c,
           (c - c // 4 - (8 * c + 13) // 25 + 19 * (y % 19) + 15) % 30 AS h,
           h - (h // 28) * (1 - (29 // (h + 1)) * ((21 - y % 19) // 11)) AS i,
           (y + y // 4 + i + 2 - c + c // 4) % 7 AS j,
           CAST(sale_date - make_date(y, 3, 28) - (i - j) AS INT) AS distance
    FROM country_sales LEFT JOIN $dates USING (date_text)
)
SELECT entry_id, sale_date,
       CAST(coalesce(sale_date - CASE y
           WHEN 2013 THEN DATE '2013-03-31' WHEN 2014 THEN DATE '2014-04-20'
           WHEN 2015 THEN DATE '2015-04-05' WHEN 2016 THEN DATE '2016-03-27' END, 999) AS INT)
           AS days_to_easter,
       if(days_to_easter BETWEEN -7 AND 7, 1, 0) AS easter_effect,
       distance AS days_any_year,
       if(distance BETWEEN -7 AND 7, 1, 0) AS effect_any_year
FROM dated
