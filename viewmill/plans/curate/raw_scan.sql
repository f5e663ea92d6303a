WITH files AS (
    SELECT path, regexp_extract(path, '^execution_date=([^/]+)/', 1) AS execution_date,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc
    FROM raw_files WHERE regexp_matches(path, '^execution_date=[^/]+/') AND ends_with(path, '/data.json')
)
SELECT path, execution_date, doc IS NULL AS rejected,
       CASE WHEN json_type(doc, '$.media_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.media_id' AS BIGINT) END AS media_id,
       doc ->> '$.name' AS name,
       CASE WHEN json_type(doc, '$.media_info.duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.media_info.duration')::DOUBLE END AS duration,
       CASE WHEN json_type(doc, '$.stats.play_count') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.stats.play_count' AS BIGINT) END AS play_count,
       doc ->> '$.ingestion_timestamp' AS ingestion_timestamp
FROM files
