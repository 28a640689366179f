-- The trading days of the last 30 days with the mean of the store's earlier ones.
WITH marked AS (
    SELECT *, coalesce(promo, 0) AS promo_state,
           sale_date > (SELECT max(sale_date) - 30 FROM daily_sales) AS recent
    FROM $trading
), means AS (
    SELECT store_id, promo_state, CAST(sum(sales_amount) AS DOUBLE) / count(*) AS forecast
    FROM marked WHERE NOT recent GROUP BY ALL
)
SELECT row_id, store_id, sale_date, sales_amount, forecast, sales_amount - forecast AS residual
FROM marked JOIN means USING (store_id, promo_state)
WHERE recent
