WITH readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
)
SELECT execution_date, project_id, row_number() OVER (project ORDER BY plays DESC, media_id)::INTEGER AS position,
       media_id, title, plays, plays / sum(plays) OVER project AS share_of_project
FROM readings JOIN dim_media USING (execution_date, media_id) WHERE plays > 0 AND project_id IS NOT NULL
WINDOW project AS (PARTITION BY execution_date, project_id) QUALIFY position <= 3
