SELECT execution_date, media_id, title, project_name, plays, unique_visitors, engagement_pct
FROM fact_engagement JOIN dim_media USING (media_id, execution_date)
WHERE execution_date = (
    SELECT max(execution_date) FROM dim_media WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
)
