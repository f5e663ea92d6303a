WITH files AS (
    SELECT *, try_cast(content AS JSON) AS doc,
           regexp_extract(path, '^execution_date=([^/]+)/media_id=([^/]+)/data\.json$', ['day', 'id']) AS place
    FROM raw_files
)
SELECT path,
       CASE WHEN place.id = '' THEN 'stray'
            WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(doc, '$.media_id'), '') NOT LIKE '%BIGINT' THEN 'bad_id'
            WHEN (doc ->> '$.media_id') <> place.id THEN 'id_mismatch'
            WHEN json_type(doc, '$.stats') IS DISTINCT FROM 'OBJECT'
              OR json_type(doc, '$.stats.load_count') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR json_type(doc, '$.stats.play_count') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR json_type(doc, '$.stats.visitors') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'bad_stats'
       END AS reason,
       nullif(place.day, '') AS execution_date, nullif(place.id, '') AS folder_id, strlen(content) AS content_bytes
FROM files WHERE reason IS NOT NULL
