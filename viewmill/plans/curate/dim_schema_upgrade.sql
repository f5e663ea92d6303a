WITH files AS (
    SELECT path, regexp_extract(path, '^execution_date=([^/]+)/', 1) AS execution_date,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc
    FROM raw_files WHERE regexp_matches(path, '^execution_date=[^/]+/') AND ends_with(path, '/data.json')
),
winners AS (
    SELECT execution_date, doc,
           CASE WHEN json_type(doc, '$.media_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.media_id' AS BIGINT) END AS media_id
    FROM files WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY doc ->> '$.ingestion_timestamp' DESC NULLS LAST, path DESC) = 1
)
SELECT execution_date, media_id, doc ->> '$.name' AS title,
       CASE WHEN json_type(doc, '$.media_info.progress') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.media_info.progress')::DOUBLE END AS progress,
       doc ->> '$.media_info.section' AS section, doc ->> '$.media_info.thumbnail.url' AS thumbnail_url,
       CASE WHEN json_type(doc, '$.media_info.tags') = 'ARRAY'
            THEN coalesce(array_to_string(doc ->> '$.media_info.tags[*]', ','), '') END AS tag_list
FROM winners
UNION ALL BY NAME
SELECT execution_date, media_id, title FROM dim_media ANTI JOIN winners USING (execution_date)
