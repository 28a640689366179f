SELECT run_name,
       CAST(row_number() OVER (PARTITION BY run_name ORDER BY rmspe, log_id, run_no) AS INT)
           AS place,
       log_id, run_no, rmspe, count(*) OVER (PARTITION BY run_name) AS rated_runs
FROM $logged_runs
WHERE run_name IS NOT NULL AND rmspe IS NOT NULL
QUALIFY place <= 3
