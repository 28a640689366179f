SELECT store_id, count(*) FILTER (promo = 1) AS promo_rows,
       count(*) FILTER (promo = 0) AS plain_rows,
       avg(sales_amount) FILTER (promo = 1) AS promo_mean,
       avg(sales_amount) FILTER (promo = 0) AS plain_mean,
       promo_mean / plain_mean AS lift_ratio
FROM $trading
GROUP BY store_id
