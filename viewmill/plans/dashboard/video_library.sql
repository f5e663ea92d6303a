WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
dim AS (SELECT * FROM dim_media WHERE execution_date = (SELECT day FROM latest)),
library AS (
    SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, media_id NULLS LAST)::INTEGER AS position, *
    FROM dim
)
SELECT position, media_id, title, duration_seconds, media_type, status, project_name, created_at
FROM library WHERE position <= 50
