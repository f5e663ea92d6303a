WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
)
SELECT media_id, execution_date, stats.play_count AS plays, lag(execution_date) OVER w AS previous_date,
       greatest(stats.play_count - lag(stats.play_count) OVER w, 0) AS new_plays
FROM winners WHERE media_id IS NOT NULL AND stats.play_count IS NOT NULL
WINDOW w AS (PARTITION BY media_id ORDER BY execution_date) QUALIFY previous_date IS NOT NULL
