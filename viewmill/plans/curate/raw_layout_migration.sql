WITH files AS (
    SELECT path, regexp_extract(path, '^execution_date=([^/]+)/', 1) AS execution_date,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc
    FROM raw_files WHERE regexp_matches(path, '^execution_date=[^/]+/') AND ends_with(path, '/data.json')
)
SELECT execution_date,
       CASE WHEN json_type(doc, '$.media_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.media_id' AS BIGINT) END AS media_id,
       doc ->> '$.name' AS name, doc ->> '$.ingestion_timestamp' AS ingestion_timestamp,
       CASE WHEN json_type(doc, '$.media_info') = 'OBJECT'
            THEN len(json_keys(doc, '$.media_info')) END::INTEGER AS media_fields,
       doc ->> '$.media_info.thumbnail.url' AS thumbnail_url,
       CASE WHEN json_type(doc, '$.media_info.tags') = 'ARRAY'
            THEN json_array_length(doc, '$.media_info.tags') END::INTEGER AS tag_count
FROM files WHERE doc IS NOT NULL
