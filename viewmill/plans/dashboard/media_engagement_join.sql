SELECT execution_date, media_id, title, project_id, project_name, media_type, archived, duration_seconds,
       page_loads, plays, unique_visitors, hours_watched, engagement_pct
FROM dim_media JOIN fact_engagement USING (execution_date, media_id)
