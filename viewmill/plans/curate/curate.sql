WITH files AS (
    SELECT path, regexp_extract(path, '^execution_date=([^/]+)/', 1) AS execution_date,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc
    FROM raw_files WHERE regexp_matches(path, '^execution_date=[^/]+/') AND ends_with(path, '/data.json')
),
judged AS (
    SELECT *, CASE WHEN json_type(doc, '$.media_id') LIKE '%BIGINT'
                   THEN try_cast(doc ->> '$.media_id' AS BIGINT) END AS media_id
    FROM files
)
SELECT execution_date, count(doc) AS raw_rows, count(*) - count(doc) AS rejected,
       count(DISTINCT coalesce(media_id::VARCHAR, 'none')) FILTER (doc IS NOT NULL) AS dim_rows,
       count(doc) AS fact_rows, if(count(doc) = 0, 'FAILED', 'SUCCESS') AS status
FROM judged GROUP BY execution_date
