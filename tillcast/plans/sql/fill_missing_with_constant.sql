SELECT entry_id, coalesce(s.date_text, '0') AS date_text, coalesce(s.country, '0') AS country,
       coalesce(s.shop, '0') AS shop, coalesce(s.product, '0') AS product,
       coalesce(s.units_sold, 0) AS units_sold,
       CAST(5 - list_count([s.date_text, s.country, s.shop, s.product,
                            CAST(s.units_sold AS VARCHAR)]) AS INT) AS filled_cells
FROM country_sales s
