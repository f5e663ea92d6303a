SELECT path, nullif(place.day, '') AS execution_date, nullif(place.id, '') AS folder_id
FROM (
    SELECT path, regexp_extract(path, '^execution_date=([^/]+)/media_id=([^/]+)/data\.json$', ['day', 'id']) AS place
    FROM raw_files
)
