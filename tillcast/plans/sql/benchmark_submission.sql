WITH trading AS $trading, means AS (
    SELECT store_id, coalesce(promo, 0) AS promo_state, avg(sales_amount) AS mean
    FROM trading GROUP BY ALL
)
SELECT scoring_id,
       if(is_open = 0, 0, coalesce(mean, (SELECT avg(sales_amount) FROM trading), 0)) AS predicted,
       CASE WHEN is_open = 0 THEN 'closed' WHEN mean IS NULL THEN 'chain' ELSE 'store_promo' END
           AS basis
FROM scoring_days s
LEFT JOIN means m ON s.store_id = m.store_id AND coalesce(promo, 0) = promo_state
