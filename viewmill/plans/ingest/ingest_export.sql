WITH objects AS (
    SELECT page_no, entry_id, element,
           CASE WHEN json_type(element, '$.id') LIKE '%BIGINT'
                THEN try_cast(element ->> '$.id' AS BIGINT) END AS media_id,
           CASE WHEN json_exists(element, '$.name') THEN element ->> '$.name' ELSE 'unknown' END AS name
    FROM (SELECT *, try_cast(media AS JSON) AS element FROM host_catalogue)
    WHERE json_type(element) = 'OBJECT'
),
answers AS (
    SELECT media_ref,
           CASE WHEN stats_status = 200 AND json_type(try_cast(stats_body AS JSON)) = 'OBJECT'
                THEN stats_body END AS stats
    FROM host_catalogue
    QUALIFY row_number() OVER (PARTITION BY media_ref ORDER BY page_no DESC, entry_id DESC) = 1
),
zone AS (
    SELECT o.*, a.stats FROM objects o LEFT JOIN answers a ON a.media_ref = o.media_id::VARCHAR
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY page_no DESC, entry_id DESC) = 1
)
SELECT media_id, name, element ->> '$.hashed_id' AS hashed_id,
       CASE WHEN json_type(stats, '$.play_count') LIKE '%BIGINT'
            THEN try_cast(stats ->> '$.play_count' AS BIGINT) END AS play_count,
       CASE WHEN json_type(stats, '$.hours_watched') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (stats ->> '$.hours_watched')::DOUBLE END AS hours_watched
FROM zone
