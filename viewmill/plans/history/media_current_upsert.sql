WITH newest AS (
    SELECT * FROM dim_media WHERE media_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY execution_date DESC) = 1
),
incoming AS (
    SELECT * FROM raw_envelopes WHERE media_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY media_id ORDER BY execution_date DESC, ingestion_timestamp DESC, write_id DESC) = 1
),
applied AS (
    SELECT i.media_id, i.execution_date, i.name AS title, i.media_info.status AS status,
           i.media_info.archived AS archived, i.media_info.project.id AS project_id,
           if(s.media_id IS NULL, 'inserted', 'updated') AS action
    FROM incoming i LEFT JOIN newest s ON s.media_id = i.media_id
    WHERE s.media_id IS NULL OR i.execution_date >= s.execution_date
)
SELECT * FROM applied
UNION ALL
SELECT media_id, execution_date, title, status, archived, project_id, 'kept'
FROM newest ANTI JOIN applied USING (media_id)
