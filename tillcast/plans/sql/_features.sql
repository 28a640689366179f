-- The model features and the target of `days`, which the enclosing statement defines.
WITH codes AS $codes, prepared AS (
    SELECT *, 2 * pi() * (sale_date - DATE '1970-01-01') / 365.25 AS angle,
           coalesce(sale_date - CASE year(sale_date)
               WHEN 2013 THEN DATE '2013-03-31' WHEN 2014 THEN DATE '2014-04-20'
               WHEN 2015 THEN DATE '2015-04-05' WHEN 2016 THEN DATE '2016-03-27' END, 999) AS easter
    FROM days LEFT JOIN store_profiles USING (store_id)
)
SELECT row_id, sale_date, store_id,
       CAST(isodow(sale_date) - 1 AS INT) AS day_of_week,
       coalesce(promo, 0) AS promo,
       CASE state_holiday WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 ELSE 0 END
           AS state_holiday,
       coalesce(school_holiday, 0) AS school_holiday,
       CAST(year(sale_date) AS INT) AS year,
       CAST(month(sale_date) AS INT) AS month,
       CAST(day(sale_date) AS INT) AS day,
       CAST(isodow(sale_date) >= 6 AS INT) AS is_weekend,
       CAST(day(sale_date) AS INT) AS day_of_month,
       if(NOT isnan(competition_distance), competition_distance, 100000) AS competition_distance,
       greatest(12 * (year(sale_date) - competition_since_year)
                + month(sale_date) - competition_since_month, 0) AS competition_open_time,
       CAST(coalesce(t.code, (SELECT count(*) FROM codes WHERE attribute = 'store_type')) AS INT)
           AS store_type,
       CAST(coalesce(a.code, (SELECT count(*) FROM codes WHERE attribute = 'assortment')) AS INT)
           AS assortment,
       if(abs(sin(angle)) < 1e-9, 0, sin(angle)) AS fourier_sin_1,
       if(abs(cos(angle)) < 1e-9, 0, cos(angle)) AS fourier_cos_1,
       if(abs(sin(2 * angle)) < 1e-9, 0, sin(2 * angle)) AS fourier_sin_2,
       if(abs(cos(2 * angle)) < 1e-9, 0, cos(2 * angle)) AS fourier_cos_2,
       if(abs(sin(3 * angle)) < 1e-9, 0, sin(3 * angle)) AS fourier_sin_3,
       if(abs(cos(3 * angle)) < 1e-9, 0, cos(3 * angle)) AS fourier_cos_3,
       if(abs(sin(4 * angle)) < 1e-9, 0, sin(4 * angle)) AS fourier_sin_4,
       if(abs(cos(4 * angle)) < 1e-9, 0, cos(4 * angle)) AS fourier_cos_4,
       if(abs(sin(5 * angle)) < 1e-9, 0, sin(5 * angle)) AS fourier_sin_5,
       if(abs(cos(5 * angle)) < 1e-9, 0, cos(5 * angle)) AS fourier_cos_5,
       CAST(easter AS INT) AS days_to_easter,
       CAST(easter BETWEEN -7 AND 7 AS INT) AS easter_effect,
       ln(1 + CAST(sales_amount AS DOUBLE)) AS target
FROM prepared p
LEFT JOIN codes t ON t.attribute = 'store_type' AND t.label = coalesce(p.store_type, 'nan')
LEFT JOIN codes a ON a.attribute = 'assortment' AND a.label = coalesce(p.assortment, 'nan')
