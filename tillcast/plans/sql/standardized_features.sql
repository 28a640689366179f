WITH days AS (
    SELECT * FROM daily_sales WHERE sales_amount > 0 AND is_open = 1
), scaled AS (
    SELECT row_id, target,
           (COLUMNS(* EXCLUDE (row_id, sale_date, target))
            - avg(COLUMNS(* EXCLUDE (row_id, sale_date, target))) OVER ())
           / nullif(stddev_pop(COLUMNS(* EXCLUDE (row_id, sale_date, target))) OVER (), 0)
    FROM $features
)
SELECT row_id,
       if(abs(COLUMNS(* EXCLUDE (row_id, target))) >= 1e-9, COLUMNS(* EXCLUDE (row_id, target)), 0),
       target
FROM scaled
