WITH faults AS (
    SELECT run_id, page_no, http_status,
           CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status = 401 THEN 'unauthorized'
                WHEN http_status = 403 THEN 'forbidden' WHEN http_status <> 200 THEN 'http_error'
                WHEN try_cast(body AS JSON) IS NULL THEN 'not_json'
                WHEN json_type(try_cast(body AS JSON)) <> 'ARRAY' THEN 'not_array' END AS fault
    FROM media_pages WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page_no) = 1
)
SELECT r.run_id, coalesce(execution_date, strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d')) AS execution_date,
       CASE WHEN token_error IS NOT NULL THEN 'no_token' ELSE coalesce(fault, 'no_page') END AS cause,
       page_no, http_status,
       coalesce('Token retrieval failed: ' || token_error,
                'Media fetch failed: ' || fault || ' on page ' || page_no
                    || coalesce(' (HTTP status ' || http_status || ')', ''),
                'Media fetch failed: no_page was received') AS message
FROM ingest_runs r LEFT JOIN faults f ON f.run_id = r.run_id AND token_error IS NULL
WHERE token_error IS NOT NULL OR fault IS NOT NULL OR r.run_id NOT IN (SELECT run_id FROM media_pages)
