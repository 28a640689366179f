SELECT row_id, store_id, sale_date,
       coalesce(day_of_week, avg(day_of_week) OVER ()) AS day_of_week,
       coalesce(sales_amount, avg(sales_amount) OVER ()) AS sales_amount,
       coalesce(customers, avg(customers) OVER ()) AS customers,
       coalesce(is_open, avg(is_open) OVER ()) AS is_open,
       coalesce(promo, avg(promo) OVER ()) AS promo,
       coalesce(school_holiday, avg(school_holiday) OVER ()) AS school_holiday,
       coalesce(competition_distance, avg(competition_distance) OVER ()) AS competition_distance,
       coalesce(competition_since_month, avg(competition_since_month) OVER ())
           AS competition_since_month,
       coalesce(competition_since_year, avg(competition_since_year) OVER ())
           AS competition_since_year,
       state_holiday, store_type, assortment
FROM $enriched
