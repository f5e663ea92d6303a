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
enriched AS (
    SELECT e.run_id, media_id, name, element, stats
    FROM elements e LEFT JOIN answers a ON a.run_id = e.run_id AND a.media_ref = e.media_id::VARCHAR
    WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY e.run_id, media_id ORDER BY page_no DESC, position DESC) = 1
)
SELECT run_id, media_id, name,
       CASE WHEN json_type(stats, '$.play_count') LIKE '%BIGINT'
            THEN try_cast(stats ->> '$.play_count' AS BIGINT) END AS play_count,
       CASE WHEN json_type(stats, '$.engagement') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (stats ->> '$.engagement')::DOUBLE END AS engagement
FROM enriched
