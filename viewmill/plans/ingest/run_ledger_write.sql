WITH runs AS (
    SELECT run_id, token_error, make_timestamp(epoch_us(started_at)) AS started,
           make_timestamp(epoch_us(ended_at)) AS ended,
           coalesce(execution_date, strftime(started, '%Y-%m-%d')) AS execution_date
    FROM ingest_runs
),
pages AS (
    SELECT DISTINCT run_id, page_no,
           CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY' THEN body END AS list,
           CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status = 401 THEN 'unauthorized'
                WHEN http_status = 403 THEN 'forbidden' WHEN http_status <> 200 THEN 'http_error'
                WHEN try_cast(body AS JSON) IS NULL THEN 'not_json' ELSE 'not_array'
           END || ' on page ' || page_no || coalesce(' (HTTP status ' || http_status || ')', '') AS fault
    FROM media_pages
),
elements AS (
    SELECT *, coalesce(json_type(element) = 'OBJECT', false) AS accepted,
           CASE WHEN json_type(element, '$.id') LIKE '%BIGINT'
                THEN try_cast(element ->> '$.id' AS BIGINT) END AS media_id,
           CASE WHEN json_exists(element, '$.name') THEN element ->> '$.name' ELSE 'unknown' END AS name
    FROM (
        SELECT run_id, page_no, unnest(json_extract(list, '$[*]')) AS element,
               generate_subscripts(json_extract(list, '$[*]'), 1) AS position
        FROM pages
    )
),
landed AS (
    SELECT * FROM runs
    WHERE token_error IS NULL
      AND run_id IN (SELECT run_id FROM pages GROUP BY run_id HAVING count(list) = count(*))
),
outcomes AS (
    SELECT r.run_id, execution_date, token_error, r.run_id IN (SELECT run_id FROM landed) AS succeeded,
           count(*) FILTER (accepted) AS objects, count(*) FILTER (NOT accepted) AS others
    FROM runs r LEFT JOIN elements e USING (run_id) GROUP BY ALL
),
unusable AS (SELECT run_id, arg_min(fault, page_no) AS cause FROM pages WHERE list IS NULL GROUP BY run_id)
SELECT o.run_id, execution_date, if(succeeded, 'SUCCESS', 'FAILED') AS status,
       if(succeeded, objects, 0) AS records_ingested, if(succeeded, others, 1) AS error_count,
       CASE WHEN succeeded THEN format('Processing error: element {} of page {} is no object', position, page_no)
            WHEN token_error IS NOT NULL THEN 'Token retrieval failed: ' || token_error
            ELSE 'Media fetch failed: ' || coalesce(cause, 'no_page was received')
       END AS message
FROM outcomes o LEFT JOIN unusable USING (run_id)
LEFT JOIN elements e ON e.run_id = o.run_id AND succeeded AND NOT accepted
