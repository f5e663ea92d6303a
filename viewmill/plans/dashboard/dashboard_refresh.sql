WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
dim AS (SELECT * FROM dim_media WHERE execution_date = (SELECT day FROM latest)),
fact AS (SELECT * FROM fact_engagement WHERE execution_date = (SELECT day FROM latest)),
played AS (
    SELECT row_number() OVER (
               ORDER BY plays DESC NULLS LAST, media_id, unique_visitors DESC NULLS LAST,
                        engagement_pct DESC NULLS LAST)::INTEGER AS position, *
    FROM dim JOIN fact USING (media_id)
),
leaders AS (
    SELECT row_number() OVER (
               ORDER BY engagement DESC NULLS LAST, media_id NULLS LAST, hours_watched DESC NULLS LAST,
                        media_name NULLS LAST, plays DESC, unique_visitors DESC NULLS LAST)::INTEGER AS position, *
    FROM (
        SELECT *, round(engagement_pct::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS engagement,
               round(hours_watched::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS hours
        FROM fact WHERE plays > 0
    )
),
library AS (
    SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, media_id NULLS LAST)::INTEGER AS position, *
    FROM dim
)
SELECT 'key_metrics' AS panel, 1 AS position, NULL::VARCHAR AS label, count(*)::DOUBLE AS amount FROM dim
UNION ALL SELECT 'key_metrics', 2, NULL, coalesce(sum(plays), 0) FROM fact
UNION ALL SELECT 'key_metrics', 3, NULL, coalesce(sum(unique_visitors), 0) FROM fact
UNION ALL SELECT 'key_metrics', 4, NULL, coalesce(avg(engagement_pct), 0) FROM fact
UNION ALL SELECT 'top_videos', position, title, plays FROM played WHERE position <= 20
UNION ALL SELECT 'top_plays', position, title, plays FROM played WHERE position <= 10
UNION ALL SELECT 'leaders', position, media_name, engagement FROM leaders WHERE position <= 15
UNION ALL SELECT 'watch_time', position, media_name, hours FROM leaders WHERE position <= 10
UNION ALL SELECT 'library', position, title, duration_seconds FROM library WHERE position <= 50
