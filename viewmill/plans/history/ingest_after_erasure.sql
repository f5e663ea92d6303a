WITH barred AS (
    SELECT media_id FROM dim_media WHERE media_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY execution_date DESC) = 1 AND archived
),
objects AS (
    SELECT page_no, entry_id, element ->> '$.hashed_id' AS hashed_id,
           CASE WHEN json_type(element, '$.id') LIKE '%BIGINT'
                THEN try_cast(element ->> '$.id' AS BIGINT) END AS media_id,
           CASE WHEN json_exists(element, '$.name') THEN element ->> '$.name' ELSE 'unknown' END AS name
    FROM (SELECT *, try_cast(media AS JSON) AS element FROM host_catalogue)
    WHERE json_type(element) = 'OBJECT'
)
SELECT media_id, name, hashed_id FROM objects ANTI JOIN barred USING (media_id)
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY page_no DESC, entry_id DESC) = 1
