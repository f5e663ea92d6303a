WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
)
SELECT execution_date, count(*) AS total_videos, coalesce(sum(stats.play_count), 0)::BIGINT AS total_plays,
       coalesce(sum(stats.visitors), 0)::BIGINT AS total_visitors, coalesce(avg(stats.engagement), 0) AS avg_engagement,
       count(*) - count(stats.play_count) AS without_plays
FROM winners GROUP BY execution_date
