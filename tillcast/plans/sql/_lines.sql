-- Every delivered line with its typed fields and its verdict.
WITH split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){9}') AS shaped,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS texts
    FROM sales_file_lines
), digits AS (
    SELECT *, list_transform(texts, lambda f: if(regexp_full_match(f, '-?[0-9]+'), f, NULL)) AS nums
    FROM split
), typed AS (
    SELECT *,
           TRY_CAST(nums[1] AS BIGINT) AS store_id,
           TRY_CAST(nums[2] AS INT) AS day_of_week,
           CASE WHEN regexp_full_match(texts[3], '\d{4}-\d\d-\d\d') AND texts[3] >= '0001'
                THEN TRY_CAST(texts[3] AS DATE) END AS sale_date,
           TRY_CAST(nums[4] AS BIGINT) AS sales_amount,
           TRY_CAST(nums[5] AS INT) AS customers,
           TRY_CAST(nums[6] AS INT) AS is_open,
           TRY_CAST(nums[7] AS INT) AS promo,
           texts[8] AS state_holiday,
           TRY_CAST(nums[9] AS INT) AS school_holiday
    FROM digits
)
SELECT * EXCLUDE (shaped, texts, nums),
       CASE WHEN line_no = 1 OR coalesce(line_text, '') = '' THEN 'skipped'
            WHEN NOT shaped THEN 'bad_shape'
            WHEN store_id IS NULL OR sale_date IS NULL THEN 'bad_key'
            WHEN (texts[2] IS NOT NULL AND day_of_week IS NULL)
              OR (texts[4] IS NOT NULL AND sales_amount IS NULL)
              OR (texts[5] IS NOT NULL AND customers IS NULL)
              OR (texts[6] IS NOT NULL AND is_open IS NULL)
              OR (texts[7] IS NOT NULL AND promo IS NULL)
              OR (texts[9] IS NOT NULL AND school_holiday IS NULL) THEN 'bad_value'
            ELSE 'good' END AS verdict
FROM typed
