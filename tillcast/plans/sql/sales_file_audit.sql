SELECT file_id, file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'bad_key') AS bad_key,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'good') AS good,
       min(sale_date) FILTER (verdict = 'good') AS first_date,
       max(sale_date) FILTER (verdict = 'good') AS last_date
FROM $lines
GROUP BY file_id, file_name
