WITH days AS (
    SELECT * REPLACE (CAST(received_at AS DATE) AS sale_date, NULL AS sales_amount) FROM daily_sales
), waves AS (
    SELECT row_id, received_at, 2 * pi() * (epoch_us(received_at) / 86400e6) / 365.25 AS angle,
           [if(abs(sin(i * angle)) < 1e-9, 0, sin(i * angle)) FOR i IN range(1, 6)] AS sines,
           [if(abs(cos(i * angle)) < 1e-9, 0, cos(i * angle)) FOR i IN range(1, 6)] AS cosines
    FROM daily_sales
)
SELECT row_id, received_at, year, month, day, day_of_week, is_weekend,
       sines[1] AS fourier_sin_1, cosines[1] AS fourier_cos_1,
       sines[2] AS fourier_sin_2, cosines[2] AS fourier_cos_2,
       sines[3] AS fourier_sin_3, cosines[3] AS fourier_cos_3,
       sines[4] AS fourier_sin_4, cosines[4] AS fourier_cos_4,
       sines[5] AS fourier_sin_5, cosines[5] AS fourier_cos_5,
       days_to_easter, easter_effect
FROM $features JOIN waves USING (row_id)
