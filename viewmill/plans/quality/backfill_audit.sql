WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
),
readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
late AS (
    SELECT media_id, execution_date, stats.play_count AS pulled,
           ingestion_timestamp::TIMESTAMP::DATE - execution_date::DATE AS lag_days
    FROM winners WHERE media_id IS NOT NULL AND lag_days > 1
)
SELECT l.execution_date, count(*) AS backfilled, max(lag_days)::INTEGER AS max_lag_days,
       count(pulled - plays) AS compared, count(*) FILTER (pulled > plays) AS inflated,
       sum(greatest(pulled - plays, 0))::BIGINT AS excess_plays
FROM late l ASOF LEFT JOIN readings r ON r.media_id = l.media_id AND l.execution_date < r.execution_date
GROUP BY l.execution_date
