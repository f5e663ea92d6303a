WITH runs AS (
    SELECT run_id, token_error, make_timestamp(epoch_us(started_at)) AS started,
           make_timestamp(epoch_us(ended_at)) AS ended,
           coalesce(execution_date, strftime(started, '%Y-%m-%d')) AS execution_date
    FROM ingest_runs
),
pages AS (
    SELECT DISTINCT run_id, page_no,
           CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY' THEN body END AS list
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
tallies AS (
    SELECT run_id, count(*) FILTER (accepted) AS objects, count(*) FILTER (NOT accepted) AS others
    FROM elements GROUP BY run_id
),
judged AS (
    SELECT *, CASE WHEN token_error IS NOT NULL THEN 'Token retrieval failed'
                   WHEN run_id NOT IN (SELECT run_id FROM landed) THEN 'Media fetch failed' END AS failure
    FROM runs LEFT JOIN tallies USING (run_id)
)
SELECT run_id, execution_date, if(failure IS NULL, 'SUCCESS', 'FAILED') AS status, failure,
       if(failure IS NULL, coalesce(objects, 0), 0) AS media_processed,
       media_processed AS records_ingested,
       if(failure IS NULL, coalesce(others, 0), 1) AS error_count,
       strftime(started, '%Y-%m-%dT%H:%M:%S.%f') AS start_time,
       strftime(ended, '%Y-%m-%dT%H:%M:%S.%f') AS end_time,
       (epoch_us(ended) - epoch_us(started)) / 1e6 AS duration_seconds
FROM judged
