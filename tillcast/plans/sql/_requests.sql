-- DuckDB's JSON parser is more lenient than the job, for example about trailing commas.
WITH bodies AS (
    SELECT DISTINCT request_id, if(json_valid(body), body, NULL) AS b FROM forecast_requests
), members AS (
    SELECT request_id, b ->> '/Store' AS store, b ->> '/Date' AS day,
           if(json_exists(b, '/Promo'), b ->> '/Promo', '0') AS promo_text,
           if(json_exists(b, '/StateHoliday'), b ->> '/StateHoliday', '0') AS holiday,
           if(json_exists(b, '/SchoolHoliday'), b ->> '/SchoolHoliday', '0') AS school,
           json_type(b) = 'OBJECT' AND json_type(b, '/Date') = 'VARCHAR'
           AND coalesce(json_type(b, '/StateHoliday'), 'VARCHAR') = 'VARCHAR'
           AND regexp_full_match(store, '-?[0-9]{1,18}')
           AND regexp_full_match(promo_text, '-?[0-9]{1,18}')
           AND regexp_full_match(school, '-?[0-9]{1,18}') AS well_formed,
           well_formed AND regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
           AND TRY_CAST(day AS DATE) IS NOT NULL AS ok
    FROM bodies
)
SELECT request_id,
       CASE WHEN ok THEN 'ok' WHEN well_formed THEN 'bad_date' ELSE 'invalid' END AS status,
       if(ok, TRY_CAST(store AS BIGINT), NULL) AS store_id,
       if(ok, TRY_CAST(day AS DATE), NULL) AS forecast_date,
       if(ok, TRY_CAST(promo_text AS BIGINT), NULL) AS promo,
       if(ok, holiday, NULL) AS state_holiday,
       if(ok, TRY_CAST(school AS BIGINT), NULL) AS school_holiday,
       if(ok, 1, NULL) AS is_open
FROM members
