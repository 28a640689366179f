-- Bins for each variable of `observed` (variable, x), which the enclosing statement defines.
WITH spread AS (
    SELECT variable, count(*) AS n, min(x) AS low, max(x) - min(x) AS span,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM observed GROUP BY variable
), layout AS (
    SELECT *, CAST(if(span = 0, 1,
        ceil(greatest(span * pow(n, 1 / 3) / (2 * nullif(iqr, 0)), log2(n) + 1))) AS INT) AS k
    FROM spread
), counted AS (
    SELECT variable, if(span = 0, 0, least(floor((x - low) * k / span), k - 1)) AS bin_no,
           count(*) AS held
    FROM observed JOIN layout USING (variable) GROUP BY ALL
)
SELECT variable, CAST(bin_no AS INT) AS bin_no, low + bin_no * span / k AS bin_low,
       low + bin_no * span / k + span / k AS bin_high, coalesce(held, 0) AS row_count
FROM (SELECT *, unnest(range(k)) AS bin_no FROM layout) LEFT JOIN counted USING (variable, bin_no)
