WITH ratios AS (
    SELECT *, forecast / sales_amount AS r FROM $benchmark
), choices AS (
    SELECT *, unnest(['none', 'standard', 'best']) AS choice,
           unnest([1, 0.985, (SELECT sum(r) / sum(r * r) FROM ratios)]) AS factor
    FROM ratios
)
SELECT choice, factor, count(*) AS row_count, 100 * sqrt(avg(pow(1 - factor * r, 2))) AS rmspe,
       avg(abs(sales_amount - factor * forecast)) AS mae
FROM choices
GROUP BY choice, factor
