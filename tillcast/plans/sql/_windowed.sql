-- Every report with its week, counted from the earliest date and from the start of monitoring.
SELECT *, isodow(sale_date) - 1 AS weekday,
       coalesce(sales_amount > 0, false) AND coalesce(is_open, 1) <> 0 AS trading,
       sale_date - CAST((sale_date - min(sale_date) OVER ()) % 7 AS INT) AS window_start,
       sale_date - CAST(((sale_date - DATE '2014-01-01') % 7 + 7) % 7 AS INT) AS aligned_start
FROM daily_sales
