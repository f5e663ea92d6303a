SELECT execution_date, media_id, write_id, name, ingestion_timestamp, stats.play_count AS plays,
       count(DISTINCT write_id) OVER media AS writes,
       stats.play_count IS NULL AND count(stats.play_count) OVER media > 0 AS lost_stats
FROM raw_envelopes WINDOW media AS (PARTITION BY execution_date, media_id)
QUALIFY row_number() OVER (media ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
