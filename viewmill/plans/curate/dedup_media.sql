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
)
SELECT execution_date, media_id, path, written AS ingestion_timestamp FROM documents
QUALIFY row_number() OVER (PARTITION BY execution_date, media_id ORDER BY written DESC NULLS LAST, path DESC) = 1
