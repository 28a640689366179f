-- International sales paired with the holiday calendar; null matches null.
SELECT s.entry_id, s.sale_date, s.country, s.shop, s.product, s.units_sold, h.holiday,
       h.listed IS NOT NULL AS matched
FROM (SELECT * FROM country_sales LEFT JOIN $dates USING (date_text)) s
LEFT JOIN (SELECT *, 1 AS listed FROM country_holidays LEFT JOIN $dates USING (date_text)) h
  ON s.sale_date IS NOT DISTINCT FROM h.sale_date AND s.country IS NOT DISTINCT FROM h.country
