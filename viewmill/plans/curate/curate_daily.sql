WITH files AS (
    SELECT path, regexp_extract(path, '^execution_date=([^/]+)/', 1) AS execution_date,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc
    FROM raw_files WHERE regexp_matches(path, '^execution_date=[^/]+/') AND ends_with(path, '/data.json')
),
documents AS (
    SELECT execution_date, path, doc ->> '$.name' AS name, doc ->> '$.ingestion_timestamp' AS written, doc,
           CASE WHEN json_type(doc, '$.media_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.media_id' AS BIGINT) END AS media_id
    FROM files WHERE doc IS NOT NULL
),
dimension AS (
    SELECT execution_date, media_id, name AS title, doc ->> '$.media_info.hashed_id' AS hashed_id,
           doc ->> '$.media_info.description' AS description,
           doc ->> '$.media_info.created' AS created_at, doc ->> '$.media_info.updated' AS updated_at,
           CASE WHEN json_type(doc, '$.media_info.duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.media_info.duration')::DOUBLE END AS duration_seconds,
           doc ->> '$.media_info.type' AS media_type, doc ->> '$.media_info.status' AS status,
           CASE WHEN json_type(doc, '$.media_info.archived') = 'BOOLEAN'
                THEN (doc ->> '$.media_info.archived')::BOOLEAN END AS archived,
           CASE WHEN json_type(doc, '$.media_info.project.id') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.media_info.project.id' AS BIGINT) END AS project_id,
           doc ->> '$.media_info.project.name' AS project_name
    FROM documents
    QUALIFY row_number() OVER (PARTITION BY execution_date, media_id ORDER BY written DESC NULLS LAST, path DESC) = 1
),
facts AS (
    SELECT execution_date, media_id, name AS media_name,
           CASE WHEN json_type(doc, '$.stats.load_count') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.stats.load_count' AS BIGINT) END AS page_loads,
           CASE WHEN json_type(doc, '$.stats.play_count') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.stats.play_count' AS BIGINT) END AS plays,
           CASE WHEN json_type(doc, '$.stats.play_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.stats.play_rate')::DOUBLE END AS play_rate,
           CASE WHEN json_type(doc, '$.stats.hours_watched') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.stats.hours_watched')::DOUBLE END AS hours_watched,
           CASE WHEN json_type(doc, '$.stats.engagement') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.stats.engagement')::DOUBLE END AS engagement_pct,
           CASE WHEN json_type(doc, '$.stats.visitors') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.stats.visitors' AS BIGINT) END AS unique_visitors
    FROM documents
)
SELECT d.*, f.* EXCLUDE (execution_date, media_id)
FROM facts f JOIN dimension d ON d.execution_date = f.execution_date AND d.media_id IS NOT DISTINCT FROM f.media_id
