WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
)
SELECT execution_date,
       row_number() OVER (PARTITION BY execution_date
           ORDER BY stats.play_count DESC NULLS LAST, media_id)::INTEGER AS position,
       media_id, name AS title, media_info.project.name AS project_name, stats.play_count AS plays
FROM winners WHERE media_id IS NOT NULL QUALIFY position <= 20
