WITH pages AS (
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
answers AS (
    SELECT run_id, media_ref, http_status,
           CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS stats
    FROM stats_replies
    QUALIFY row_number() OVER (PARTITION BY run_id, media_ref ORDER BY fetched_at DESC) = 1
),
listed AS (SELECT run_id, media_id, count(*) AS listings FROM elements WHERE media_id IS NOT NULL GROUP BY ALL),
asked AS (SELECT run_id, media_ref, count(DISTINCT fetched_at) AS replies FROM stats_replies GROUP BY ALL)
SELECT l.run_id, media_id, listings, coalesce(replies, 0) AS replies, http_status,
       CASE WHEN json_type(stats, '$.play_count') LIKE '%BIGINT'
            THEN try_cast(stats ->> '$.play_count' AS BIGINT) END AS plays
FROM listed l LEFT JOIN (asked JOIN answers USING (run_id, media_ref)) a
  ON a.run_id = l.run_id AND a.media_ref = l.media_id::VARCHAR
