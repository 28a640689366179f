-- The records of every log file that is a JSON array of objects.
WITH parsed AS (
    SELECT log_id, json_extract(if(json_valid(log_text), log_text, NULL), '$[*]') AS records
    FROM experiment_logs
), records AS (
    SELECT log_id, generate_subscripts(records, 1) AS run_no, unnest(records) AS r
    FROM parsed
    WHERE len(list_filter(records, lambda r: json_type(r) <> 'OBJECT')) = 0
)
SELECT log_id, CAST(run_no AS INT) AS run_no,
       if(json_type(r, '/timestamp') = 'VARCHAR', r ->> '/timestamp', NULL) AS logged_at,
       if(json_type(r, '/name') = 'VARCHAR', r ->> '/name', NULL) AS run_name,
       if(json_type(r, '/params/feature_count') LIKE '%BIGINT',
          TRY_CAST(r ->> '/params/feature_count' AS BIGINT), NULL) AS feature_count,
       if(json_type(r, '/params/data_size') LIKE '%BIGINT',
          TRY_CAST(r ->> '/params/data_size' AS BIGINT), NULL) AS data_size,
       if(json_type(r, '/params/model_type') = 'VARCHAR', r ->> '/params/model_type', NULL)
           AS model_type,
       if(json_type(r, '/metrics/status') = 'VARCHAR', r ->> '/metrics/status', NULL) AS status,
       if(json_type(r, '/metrics/MAE') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          TRY_CAST(r ->> '/metrics/MAE' AS DOUBLE), NULL) AS mae,
       if(json_type(r, '/metrics/RMSPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          TRY_CAST(r ->> '/metrics/RMSPE' AS DOUBLE), NULL) AS rmspe
FROM records
