SELECT l.* EXCLUDE (file_name, line_text, received_at, verdict),
       p.* EXCLUDE (store_id)
           REPLACE (nullif(competition_distance, CAST('NaN' AS DOUBLE)) AS competition_distance)
FROM $lines l LEFT JOIN store_profiles p ON l.store_id = p.store_id
WHERE verdict = 'good'
