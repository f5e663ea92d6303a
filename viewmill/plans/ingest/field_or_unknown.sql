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
)
SELECT run_id, page_no, position::INTEGER AS position, media_id, name FROM elements WHERE accepted
