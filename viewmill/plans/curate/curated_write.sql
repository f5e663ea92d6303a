WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
)
SELECT media_id, name AS media_name, stats.load_count AS page_loads, stats.play_count AS plays,
       stats.play_rate AS play_rate, stats.hours_watched AS hours_watched, stats.engagement AS engagement_pct,
       stats.visitors AS unique_visitors, execution_date
FROM winners
