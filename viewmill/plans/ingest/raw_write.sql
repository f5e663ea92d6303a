WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
)
SELECT execution_date, media_id, name, ingestion_timestamp, media_info.description AS description,
       stats.hours_watched AS hours_watched
FROM winners
