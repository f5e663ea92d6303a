WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
)
SELECT execution_date, media_id, name AS title, media_info.status AS status, media_info.project.id AS project_id,
       media_info.duration AS duration_seconds, stats.load_count AS page_loads, stats.play_count AS plays,
       stats.hours_watched AS hours_watched, stats.engagement AS engagement_pct, stats.visitors AS unique_visitors
FROM winners
