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
outcomes AS (
    SELECT r.run_id, execution_date, token_error, r.run_id IN (SELECT run_id FROM landed) AS succeeded,
           count(*) FILTER (accepted) AS objects, count(*) FILTER (NOT accepted) AS others
    FROM runs r LEFT JOIN elements e USING (run_id) GROUP BY ALL
),
stored AS (
    SELECT execution_date, count(DISTINCT coalesce(media_id::VARCHAR, 'none')) AS media
    FROM landed JOIN elements USING (run_id) WHERE accepted GROUP BY ALL
)
SELECT execution_date, count(*) AS runs, count(*) FILTER (NOT succeeded) AS failed_runs,
       sum(if(succeeded, objects, 0))::BIGINT AS records_ingested, coalesce(max(media), 0) AS stored_media
FROM outcomes LEFT JOIN stored USING (execution_date) GROUP BY execution_date
