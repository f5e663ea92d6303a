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
last_listed AS (
    SELECT o.*, a.stats FROM objects o LEFT JOIN answers a ON a.media_ref = o.media_id::VARCHAR
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY page_no DESC, entry_id DESC) = 1
),
listed AS (
    SELECT media_id, name AS title, element ->> '$.status' AS status,
           CASE WHEN json_type(element, '$.archived') = 'BOOLEAN'
                THEN (element ->> '$.archived')::BOOLEAN END AS archived,
           CASE WHEN json_type(element, '$.project.id') LIKE '%BIGINT'
                THEN try_cast(element ->> '$.project.id' AS BIGINT) END AS project_id,
           CASE WHEN json_type(stats, '$.play_count') LIKE '%BIGINT'
                THEN try_cast(stats ->> '$.play_count' AS BIGINT) END AS plays
    FROM last_listed WHERE media_id IS NOT NULL
),
ingested AS (
    SELECT media_id, execution_date AS last_ingested, name AS title, media_info.status AS status,
           media_info.archived AS archived, media_info.project.id AS project_id, media_info.hashed_id AS hashed_id,
           first_value(stats.play_count IGNORE NULLS) OVER newest_first AS plays
    FROM raw_envelopes WHERE media_id IS NOT NULL
    WINDOW newest_first AS (
        PARTITION BY media_id ORDER BY execution_date DESC, ingestion_timestamp DESC, write_id DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY row_number() OVER newest_first = 1
),
compared AS (
    SELECT media_id, h.media_id IS NOT NULL AS on_host, last_ingested, hashed_id, h.plays - l.plays AS plays_behind,
           CASE WHEN h.media_id = l.media_id THEN nullif(concat_ws(',',
               if(h.title IS DISTINCT FROM l.title, 'title', NULL),
               if(h.status IS DISTINCT FROM l.status, 'status', NULL),
               if(h.archived IS DISTINCT FROM l.archived, 'archived', NULL),
               if(h.project_id IS DISTINCT FROM l.project_id, 'project_id', NULL)), '') END AS changed_fields
    FROM listed h FULL JOIN ingested l USING (media_id)
)
SELECT media_id,
       CASE WHEN last_ingested IS NULL THEN 'not_ingested'
            WHEN on_host THEN if(changed_fields IS NULL, 'in_step', 'edited')
            WHEN hashed_id <> '' AND hashed_id IN (SELECT element ->> '$.hashed_id' FROM objects WHERE media_id IS NULL)
                THEN 'id_lost'
            ELSE 'delisted' END AS state,
       changed_fields, last_ingested, plays_behind
FROM compared
