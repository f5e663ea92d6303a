WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
)
SELECT execution_date, count(*) AS dim_rows, count(*) AS fact_rows, count(DISTINCT media_info.project.id) AS projects,
       coalesce(sum(stats.play_count), 0)::BIGINT AS total_plays, coalesce(sum(stats.hours_watched), 0) AS total_hours
FROM winners GROUP BY execution_date
