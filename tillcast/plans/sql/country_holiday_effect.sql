WITH sales AS (
    SELECT DISTINCT entry_id, sale_date, country, units_sold
    FROM country_sales JOIN $dates USING (date_text)
    WHERE country IS NOT NULL AND units_sold IS NOT NULL
), calendar AS (
    SELECT DISTINCT sale_date, country, holiday FROM country_holidays JOIN $dates USING (date_text)
), ordinary AS (
    SELECT country, avg(units_sold) AS ordinary_mean
    FROM sales ANTI JOIN calendar USING (sale_date, country) GROUP BY country
)
SELECT country, holiday, count(*) AS entry_count, avg(units_sold) AS holiday_mean, ordinary_mean,
       avg(units_sold) / nullif(ordinary_mean, 0) AS ratio
FROM sales JOIN calendar USING (sale_date, country) LEFT JOIN ordinary USING (country)
WHERE holiday IS NOT NULL
GROUP BY country, holiday, ordinary_mean
