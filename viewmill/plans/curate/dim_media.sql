WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
)
SELECT media_id, name AS title, media_info.hashed_id AS hashed_id, media_info.description AS description,
       media_info.created AS created_at, media_info.updated AS updated_at, media_info.duration AS duration_seconds,
       media_info.type AS media_type, media_info.status AS status, media_info.archived AS archived,
       media_info.project.id AS project_id, media_info.project.name AS project_name, execution_date
FROM winners
