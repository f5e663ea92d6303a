WITH dates AS (
    SELECT execution_date, lag(execution_date) OVER (ORDER BY execution_date) AS previous_date
    FROM (SELECT DISTINCT execution_date FROM dim_media) QUALIFY previous_date IS NOT NULL
),
media AS (SELECT media_id, min(execution_date) AS first_date FROM dim_media WHERE media_id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT d.execution_date, m.media_id, d.previous_date, m.first_date,
           a.media_id IS NOT NULL AS was_there, b.media_id IS NOT NULL AS is_there,
           concat_ws(',',
               CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
               CASE WHEN a.description IS DISTINCT FROM b.description THEN 'description' END,
               CASE WHEN a.duration_seconds IS DISTINCT FROM b.duration_seconds THEN 'duration_seconds' END,
               CASE WHEN a.media_type IS DISTINCT FROM b.media_type THEN 'media_type' END,
               CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END,
               CASE WHEN a.archived IS DISTINCT FROM b.archived THEN 'archived' END,
               CASE WHEN a.project_id IS DISTINCT FROM b.project_id THEN 'project_id' END,
               CASE WHEN a.project_name IS DISTINCT FROM b.project_name THEN 'project_name' END) AS fields
    FROM dates d JOIN media m ON m.first_date <= d.execution_date
    LEFT JOIN dim_media a ON a.media_id = m.media_id AND a.execution_date = d.previous_date
    LEFT JOIN dim_media b ON b.media_id = m.media_id AND b.execution_date = d.execution_date
)
SELECT execution_date, media_id, previous_date,
       CASE WHEN first_date = execution_date THEN 'added' WHEN is_there AND NOT was_there THEN 'returned'
            WHEN was_there AND NOT is_there THEN 'removed' WHEN fields <> '' THEN 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN fields END AS changed_fields
FROM compared WHERE change_type IS NOT NULL
