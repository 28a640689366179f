WITH days AS (
    SELECT *, scoring_id AS row_id, NULL AS sales_amount
    FROM scoring_days WHERE coalesce(is_open, 1) <> 0
)
SELECT row_id AS scoring_id, * EXCLUDE (row_id, target) FROM $features
