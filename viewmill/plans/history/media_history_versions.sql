WITH marked AS (
    SELECT *, [title, status, archived::VARCHAR, project_id::VARCHAR, duration_seconds::VARCHAR] AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY media_id ORDER BY execution_date) AS starts
    FROM dim_media WHERE media_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY media_id ORDER BY execution_date)::INTEGER AS version_no
    FROM marked
)
SELECT media_id, version_no, title, status, archived, project_id, duration_seconds, min(execution_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY media_id ORDER BY version_no) AS valid_to, count(*) AS snapshots
FROM numbered GROUP BY media_id, version_no, title, status, archived, project_id, duration_seconds
