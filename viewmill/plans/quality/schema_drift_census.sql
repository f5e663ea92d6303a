WITH files AS (
    SELECT path, regexp_extract(path, '^execution_date=([^/]+)/', 1) AS execution_date,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc
    FROM raw_files WHERE regexp_matches(path, '^execution_date=[^/]+/') AND ends_with(path, '/data.json')
),
objects AS (
    SELECT execution_date, path, prefix, json_extract(doc, place) AS object
    FROM files, (VALUES ('', '$'), ('media_info.', '$.media_info'), ('stats.', '$.stats'),
                        ('media_info.project.', '$.media_info.project')) levels(prefix, place)
    WHERE json_type(object) = 'OBJECT'
),
keys AS (
    SELECT execution_date, path, prefix || unnest(json_keys(object)) AS field,
           lower(unnest(json_type(object, '$.*'))) AS kind
    FROM objects
),
taken AS (SELECT execution_date, count(doc) AS n FROM files GROUP BY ALL)
SELECT execution_date, field,
       if(kind IN ('bigint', 'ubigint', 'double'), 'number', replace(kind, 'varchar', 'string')) AS json_type,
       count(DISTINCT path) AS documents, count(DISTINCT path) / max(n) AS share,
       field IN (
           'media_id', 'name', 'media_info', 'stats', 'ingestion_timestamp',
           'media_info.id', 'media_info.hashed_id', 'media_info.name', 'media_info.description',
           'media_info.type', 'media_info.status', 'media_info.archived', 'media_info.duration',
           'media_info.created', 'media_info.updated', 'media_info.project',
           'media_info.project.id', 'media_info.project.name', 'media_info.project.hashed_id',
           'stats.load_count', 'stats.play_count', 'stats.play_rate', 'stats.hours_watched',
           'stats.engagement', 'stats.visitors') AS declared
FROM keys JOIN taken USING (execution_date) GROUP BY execution_date, field, json_type
